-- Per listing location and Monday-based expiry week: listings, listed and never-completed quantity.
WITH done AS (SELECT DISTINCT food_id FROM claims WHERE status = 'Completed')
SELECT f.location, CAST(date_trunc('week', f.expiry_date) AS DATE) AS week_start, COUNT(*) AS listings,
       CAST(SUM(f.quantity) AS BIGINT) AS listed_quantity,
       CAST(COALESCE(SUM(CASE WHEN d.food_id IS NULL THEN f.quantity END), 0) AS BIGINT) AS wasted_quantity
FROM food_listings f LEFT JOIN done d ON f.food_id = d.food_id
WHERE f.expiry_date IS NOT NULL
GROUP BY f.location, CAST(date_trunc('week', f.expiry_date) AS DATE)
