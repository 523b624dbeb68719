-- Listings open on 2026-06-15: not expired and without a completed claim.
SELECT f.food_id, f.food_name, f.quantity, f.expiry_date, f.provider_id, f.location, f.food_type, f.meal_type,
       CAST(f.expiry_date - DATE '2026-06-15' AS INTEGER) AS days_left,
       (SELECT COUNT(*) FROM claims c WHERE c.food_id = f.food_id AND c.status IS NOT NULL) AS open_claims
FROM food_listings f
WHERE f.expiry_date >= DATE '2026-06-15'
  AND NOT EXISTS (SELECT 1 FROM claims c WHERE c.food_id = f.food_id AND c.status = 'Completed')
