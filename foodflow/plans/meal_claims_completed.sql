-- The meal type with most completed claims.
SELECT f.meal_type, COUNT(*) AS total_claims
FROM claims c JOIN food_listings f ON c.food_id = f.food_id
WHERE c.status = 'Completed'
GROUP BY f.meal_type
ORDER BY total_claims DESC, f.meal_type ASC NULLS LAST
LIMIT 1
