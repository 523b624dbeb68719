-- Listed quantity per provider name.
SELECT p.name AS provider_name, CAST(SUM(f.quantity) AS BIGINT) AS total_quantity_donated
FROM food_listings f JOIN providers p ON f.provider_id = p.provider_id
GROUP BY p.name
