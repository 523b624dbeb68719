-- Top 3 food types by listings.
SELECT food_type, COUNT(*) AS total_listings
FROM food_listings GROUP BY food_type
ORDER BY total_listings DESC, food_type ASC NULLS LAST
LIMIT 3
