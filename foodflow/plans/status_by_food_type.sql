-- Claim status counts per food type with the share within the food type.
SELECT f.food_type, c.status, COUNT(*) AS n,
       COUNT(*) * 1.0 / SUM(COUNT(*)) OVER (PARTITION BY f.food_type) AS share
FROM claims c JOIN food_listings f ON c.food_id = f.food_id
GROUP BY f.food_type, c.status
