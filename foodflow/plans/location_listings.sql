-- The listing location with most listings.
SELECT location AS city, COUNT(*) AS number_of_listings
FROM food_listings GROUP BY location
ORDER BY number_of_listings DESC, city ASC NULLS LAST
LIMIT 1
