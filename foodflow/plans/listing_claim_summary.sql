-- One row per listing with claim counts by outcome.
SELECT f.food_id, f.food_name, f.quantity, f.expiry_date, f.provider_id, f.location, f.food_type, f.meal_type,
       COUNT(c.claim_id) AS n_claims,
       COUNT(CASE WHEN c.status = 'Completed' THEN 1 END) AS n_completed,
       COUNT(CASE WHEN c.status <> 'Completed' THEN 1 END) AS n_other,
       COUNT(CASE WHEN c.claim_id IS NOT NULL AND c.status IS NULL THEN 1 END) AS n_null_status
FROM food_listings f LEFT JOIN claims c ON f.food_id = c.food_id
GROUP BY f.food_id, f.food_name, f.quantity, f.expiry_date, f.provider_id, f.location, f.food_type, f.meal_type
