-- Top 5 listings by claims.
SELECT f.food_name, f.food_id, COUNT(*) AS total_claims
FROM claims c JOIN food_listings f ON c.food_id = f.food_id
GROUP BY f.food_id, f.food_name
ORDER BY total_claims DESC, f.food_id ASC
LIMIT 5
