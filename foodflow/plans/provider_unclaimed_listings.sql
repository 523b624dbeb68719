-- Top 5 provider names by listings minus claims on them.
SELECT p.name AS provider_name,
       COUNT(DISTINCT f.food_id) AS total_listings,
       COUNT(DISTINCT c.claim_id) AS total_claims,
       COUNT(DISTINCT f.food_id) - COUNT(DISTINCT c.claim_id) AS unclaimed_listings
FROM providers p JOIN food_listings f ON p.provider_id = f.provider_id
LEFT JOIN claims c ON f.food_id = c.food_id
GROUP BY p.name
ORDER BY unclaimed_listings DESC, provider_name ASC NULLS LAST
LIMIT 5
