-- Claims per ISO weekday and hour.
SELECT CAST(isodow(timestamp) AS INTEGER) AS weekday, CAST(hour(timestamp) AS INTEGER) AS hour,
       COUNT(*) AS claims, COUNT(CASE WHEN status = 'Completed' THEN 1 END) AS completed
FROM claims WHERE timestamp IS NOT NULL GROUP BY 1, 2
