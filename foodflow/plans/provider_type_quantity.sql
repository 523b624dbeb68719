-- Top 3 listing provider types by listed quantity.
SELECT provider_type, CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM food_listings
GROUP BY provider_type
ORDER BY total_quantity DESC NULLS FIRST, provider_type ASC NULLS LAST
LIMIT 3
