-- Completed flows from providers to receivers.
SELECT p.provider_id, p.name AS provider_name, r.receiver_id, r.name AS receiver_name,
       COUNT(*) AS completed_claims, CAST(SUM(f.quantity) AS BIGINT) AS quantity
FROM claims c JOIN food_listings f ON c.food_id = f.food_id
JOIN providers p ON f.provider_id = p.provider_id
JOIN receivers r ON c.receiver_id = r.receiver_id
WHERE c.status = 'Completed'
GROUP BY p.provider_id, p.name, r.receiver_id, r.name
