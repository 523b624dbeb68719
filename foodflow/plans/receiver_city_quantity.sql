-- Quantity received through completed claims per receiver city.
SELECT r.city, CAST(SUM(f.quantity) AS BIGINT) AS total_claimed
FROM claims c JOIN receivers r ON c.receiver_id = r.receiver_id
JOIN food_listings f ON c.food_id = f.food_id
WHERE c.status = 'Completed'
GROUP BY r.city
