-- Claims per month with completion share.
SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, COUNT(*) AS claims,
       COUNT(CASE WHEN status = 'Completed' THEN 1 END) AS completed,
       COUNT(CASE WHEN status IS NULL THEN 1 END) AS null_status,
       COUNT(CASE WHEN status = 'Completed' THEN 1 END) * 1.0 / COUNT(*) AS completion_rate
FROM claims WHERE timestamp IS NOT NULL GROUP BY 1
