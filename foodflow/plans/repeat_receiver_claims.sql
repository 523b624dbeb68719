-- Receiver and listing pairs claimed more than once.
SELECT food_id, receiver_id, COUNT(*) AS n_claims,
       COUNT(CASE WHEN status = 'Completed' THEN 1 END) AS n_completed,
       MIN(timestamp) AS first_at, MAX(timestamp) AS last_at
FROM claims WHERE food_id IS NOT NULL AND receiver_id IS NOT NULL
GROUP BY food_id, receiver_id HAVING COUNT(*) >= 2
