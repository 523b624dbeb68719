-- Unrounded share of claims per status.
SELECT status, COUNT(*) * 100.0 / (SELECT COUNT(*) FROM claims) AS percentage
FROM claims GROUP BY status
