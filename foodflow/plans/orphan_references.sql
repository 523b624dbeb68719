-- Dangling references between the four tables.
SELECT 'listing_provider' AS relation, f.food_id AS row_id, f.provider_id AS ref_id
FROM food_listings f WHERE f.provider_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM providers p WHERE p.provider_id = f.provider_id)
UNION ALL
SELECT 'claim_listing', c.claim_id, c.food_id FROM claims c WHERE c.food_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM food_listings f WHERE f.food_id = c.food_id)
UNION ALL
SELECT 'claim_receiver', c.claim_id, c.receiver_id FROM claims c WHERE c.receiver_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM receivers r WHERE r.receiver_id = c.receiver_id)
