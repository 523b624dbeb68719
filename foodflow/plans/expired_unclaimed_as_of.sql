-- Per provider: listings expired before 2026-07-01 without a completed claim.
SELECT p.provider_id, p.name AS provider_name, COUNT(*) AS wasted_listings,
       CAST(SUM(f.quantity) AS BIGINT) AS wasted_quantity
FROM food_listings f JOIN providers p ON f.provider_id = p.provider_id
WHERE f.expiry_date < DATE '2026-07-01'
  AND NOT EXISTS (SELECT 1 FROM claims c WHERE c.food_id = f.food_id AND c.status = 'Completed')
GROUP BY p.provider_id, p.name
