-- One wide row per claim with listing, provider and receiver attributes.
SELECT c.claim_id, c.food_id, c.receiver_id, c.status, c.timestamp,
       f.food_name, f.quantity, f.expiry_date, f.food_type, f.meal_type, f.location, f.provider_id,
       p.name AS provider_name, p.type AS provider_type, p.city AS provider_city,
       r.name AS receiver_name, r.type AS receiver_type, r.city AS receiver_city,
       COALESCE(c.status = 'Completed', false) AS is_completed,
       c.timestamp > CAST(f.expiry_date AS TIMESTAMP) AS is_late
FROM claims c
LEFT JOIN food_listings f ON c.food_id = f.food_id
LEFT JOIN providers p ON f.provider_id = p.provider_id
LEFT JOIN receivers r ON c.receiver_id = r.receiver_id
