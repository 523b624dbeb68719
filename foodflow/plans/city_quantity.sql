-- Top 5 provider cities by listed quantity, joined through the provider row.
SELECT p.city, CAST(SUM(f.quantity) AS BIGINT) AS total_quantity, COUNT(*) AS total_listings
FROM food_listings f JOIN providers p ON f.provider_id = p.provider_id
GROUP BY p.city
ORDER BY total_quantity DESC NULLS FIRST, city ASC NULLS LAST
LIMIT 5
