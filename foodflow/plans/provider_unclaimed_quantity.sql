-- Quantity of listings with no completed claim per provider name (NOT IN semantics).
SELECT p.name AS provider_name, CAST(SUM(f.quantity) AS BIGINT) AS total_unclaimed_quantity
FROM food_listings f JOIN providers p ON f.provider_id = p.provider_id
WHERE f.food_id NOT IN (SELECT food_id FROM claims WHERE status = 'Completed')
GROUP BY p.name
