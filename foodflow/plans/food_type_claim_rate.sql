-- Listings, claims and claims per hundred listings per food type (direct join + DISTINCT).
SELECT f.food_type,
       COUNT(DISTINCT f.food_id) AS total_listings,
       COUNT(DISTINCT c.claim_id) AS total_claims,
       CAST(ROUND(CAST(COUNT(DISTINCT c.claim_id) AS DECIMAL(38,10)) * 100 / COUNT(DISTINCT f.food_id), 2) AS DOUBLE) AS claim_rate
FROM food_listings f LEFT JOIN claims c ON f.food_id = c.food_id
GROUP BY f.food_type
ORDER BY claim_rate ASC, f.food_type ASC NULLS LAST
