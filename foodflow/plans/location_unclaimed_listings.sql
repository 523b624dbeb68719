-- Top 5 listing locations by listings minus claims on them.
SELECT f.location AS city,
       COUNT(DISTINCT f.food_id) AS total_listings,
       COUNT(c.claim_id) AS claimed_listings,
       COUNT(DISTINCT f.food_id) - COUNT(c.claim_id) AS unclaimed_listings
FROM food_listings f LEFT JOIN claims c ON f.food_id = c.food_id
GROUP BY f.location
ORDER BY unclaimed_listings DESC, city ASC NULLS LAST
LIMIT 5
