-- Per provider and expiry month: listed and never-completed quantity with its share.
WITH done AS (SELECT DISTINCT food_id FROM claims WHERE status = 'Completed')
SELECT p.provider_id, p.name AS provider_name, CAST(date_trunc('month', f.expiry_date) AS DATE) AS expiry_month,
       COUNT(*) AS listings, CAST(SUM(f.quantity) AS BIGINT) AS listed_quantity,
       CAST(COALESCE(SUM(CASE WHEN d.food_id IS NULL THEN f.quantity END), 0) AS BIGINT) AS unclaimed_quantity,
       COALESCE(SUM(CASE WHEN d.food_id IS NULL THEN f.quantity END), 0) * 1.0 / NULLIF(SUM(f.quantity), 0) AS waste_share
FROM food_listings f JOIN providers p ON f.provider_id = p.provider_id
LEFT JOIN done d ON f.food_id = d.food_id
WHERE f.expiry_date IS NOT NULL
GROUP BY p.provider_id, p.name, CAST(date_trunc('month', f.expiry_date) AS DATE)
