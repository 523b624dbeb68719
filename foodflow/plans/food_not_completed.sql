-- Top 10 food names by distinct listings lacking a claim or having a non-completed one.
SELECT f.food_name, COUNT(DISTINCT f.food_id) AS unclaimed_listings
FROM food_listings f LEFT JOIN claims c ON f.food_id = c.food_id
WHERE c.claim_id IS NULL OR c.status <> 'Completed'
GROUP BY f.food_name
ORDER BY unclaimed_listings DESC, f.food_name ASC NULLS LAST
LIMIT 10
