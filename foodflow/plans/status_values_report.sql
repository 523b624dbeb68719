-- Distinct status spellings, whether known, and their normalised form.
SELECT status, COUNT(*) AS n,
       COALESCE(status IN ('Completed', 'Pending', 'Cancelled'), false) AS known,
       upper(substr(regexp_replace(status, '^\s+|\s+$', '', 'g'), 1, 1))
         || lower(substr(regexp_replace(status, '^\s+|\s+$', '', 'g'), 2)) AS normalised
FROM claims GROUP BY status
