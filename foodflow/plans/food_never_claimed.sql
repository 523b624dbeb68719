-- Top 5 food names by listings that have no claim.
SELECT f.food_name, COUNT(*) AS total_listed
FROM food_listings f LEFT JOIN claims c ON f.food_id = c.food_id
WHERE c.claim_id IS NULL
GROUP BY f.food_name
ORDER BY total_listed DESC, f.food_name ASC NULLS LAST
LIMIT 5
