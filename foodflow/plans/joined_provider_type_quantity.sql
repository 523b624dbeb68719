-- Listed quantity per provider type from the provider table.
SELECT p.type AS provider_type, CAST(SUM(f.quantity) AS BIGINT) AS total_quantity
FROM food_listings f JOIN providers p ON f.provider_id = p.provider_id
GROUP BY p.type
