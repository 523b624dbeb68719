-- Claims per status with rounded share of all claims.
SELECT status, COUNT(*) AS total_claims,
       CAST(ROUND(CAST(COUNT(*) AS DECIMAL(38,10)) * 100 / (SELECT COUNT(*) FROM claims), 2) AS DOUBLE) AS percentage
FROM claims GROUP BY status
