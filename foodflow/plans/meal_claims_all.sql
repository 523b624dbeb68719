-- The meal type with most claims.
SELECT f.meal_type, COUNT(*) AS claim_count
FROM claims c JOIN food_listings f ON c.food_id = f.food_id
GROUP BY f.meal_type
ORDER BY claim_count DESC, f.meal_type ASC NULLS LAST
LIMIT 1
