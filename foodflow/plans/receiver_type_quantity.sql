-- Quantity received through completed claims per receiver type.
SELECT r.type AS receiver_type, CAST(SUM(f.quantity) AS BIGINT) AS total_quantity_received
FROM claims c JOIN food_listings f ON c.food_id = f.food_id
JOIN receivers r ON c.receiver_id = r.receiver_id
WHERE c.status = 'Completed'
GROUP BY r.type
