-- Per city: listed supply against received completed claims; null city pairs with null.
WITH s AS (SELECT location AS city, COUNT(*) AS listings, SUM(quantity) AS listed_quantity
           FROM food_listings GROUP BY location),
     d AS (SELECT r.city, COUNT(*) AS completed_claims, SUM(f.quantity) AS received_quantity
           FROM claims c JOIN receivers r ON c.receiver_id = r.receiver_id
           JOIN food_listings f ON c.food_id = f.food_id
           WHERE c.status = 'Completed' GROUP BY r.city)
SELECT COALESCE(s.city, d.city) AS city, COALESCE(s.listings, 0) AS listings,
       CAST(s.listed_quantity AS BIGINT) AS listed_quantity,
       COALESCE(d.completed_claims, 0) AS completed_claims,
       CAST(d.received_quantity AS BIGINT) AS received_quantity
FROM s FULL OUTER JOIN d ON s.city IS NOT DISTINCT FROM d.city
