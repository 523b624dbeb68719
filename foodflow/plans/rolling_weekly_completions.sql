-- Per receiver city and day: completed claims that day and over the 7 days ending that day.
WITH d AS (
  SELECT r.city, CAST(c.timestamp AS DATE) AS claim_date, COUNT(*) AS completed_day
  FROM claims c JOIN receivers r ON c.receiver_id = r.receiver_id
  WHERE c.status = 'Completed' AND c.timestamp IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.city, a.claim_date, a.completed_day,
       CAST((SELECT SUM(b.completed_day) FROM d b
             WHERE b.city IS NOT DISTINCT FROM a.city
               AND b.claim_date BETWEEN a.claim_date - INTERVAL 6 DAY AND a.claim_date) AS BIGINT) AS completed_7d
FROM d a
