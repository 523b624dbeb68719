-- Claims per day and status.
SELECT CAST(timestamp AS DATE) AS claim_date, status, COUNT(*) AS n
FROM claims WHERE timestamp IS NOT NULL GROUP BY 1, 2
