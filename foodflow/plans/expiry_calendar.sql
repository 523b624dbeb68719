-- Per expiry date: listings, quantity, listings with a completed claim, quantity left unclaimed.
WITH done AS (SELECT DISTINCT food_id FROM claims WHERE status = 'Completed')
SELECT f.expiry_date, COUNT(*) AS listings, CAST(SUM(f.quantity) AS BIGINT) AS listed_quantity,
       COUNT(d.food_id) AS completed_listings,
       CAST(SUM(CASE WHEN d.food_id IS NULL THEN f.quantity END) AS BIGINT) AS unclaimed_quantity
FROM food_listings f LEFT JOIN done d ON f.food_id = d.food_id
GROUP BY f.expiry_date
