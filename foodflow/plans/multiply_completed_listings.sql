-- Listings with two or more completed claims.
SELECT f.food_id, COUNT(*) AS n_completed, COUNT(DISTINCT c.receiver_id) AS n_receivers, f.quantity
FROM claims c JOIN food_listings f ON c.food_id = f.food_id
WHERE c.status = 'Completed'
GROUP BY f.food_id, f.quantity
HAVING COUNT(*) >= 2
