-- One row per provider: listings, quantity, claims, completed claims, quantity never completed.
WITH lc AS (
  SELECT f.food_id, f.provider_id, f.quantity,
         COUNT(c.claim_id) AS n, COUNT(CASE WHEN c.status = 'Completed' THEN 1 END) AS k
  FROM food_listings f LEFT JOIN claims c ON f.food_id = c.food_id
  GROUP BY f.food_id, f.provider_id, f.quantity
)
SELECT p.provider_id, p.name, p.type, p.city,
       COUNT(lc.food_id) AS n_listings,
       CAST(SUM(lc.quantity) AS BIGINT) AS listed_quantity,
       CAST(COALESCE(SUM(lc.n), 0) AS BIGINT) AS n_claims,
       CAST(COALESCE(SUM(lc.k), 0) AS BIGINT) AS n_completed,
       CAST(SUM(CASE WHEN lc.k = 0 THEN lc.quantity END) AS BIGINT) AS unclaimed_quantity
FROM providers p LEFT JOIN lc ON lc.provider_id = p.provider_id
GROUP BY p.provider_id, p.name, p.type, p.city
