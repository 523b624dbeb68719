-- City keys written in two or more ways across the three sources.
WITH s AS (
  SELECT city AS spelling, 'p' AS src FROM providers WHERE city IS NOT NULL
  UNION ALL SELECT city, 'r' FROM receivers WHERE city IS NOT NULL
  UNION ALL SELECT location, 'l' FROM food_listings WHERE location IS NOT NULL
), g AS (
  SELECT lower(regexp_replace(spelling, '^\s+|\s+$', '', 'g')) AS city_key, spelling,
         COUNT(CASE WHEN src = 'p' THEN 1 END) AS n_providers,
         COUNT(CASE WHEN src = 'r' THEN 1 END) AS n_receivers,
         COUNT(CASE WHEN src = 'l' THEN 1 END) AS n_listings
  FROM s GROUP BY spelling
)
SELECT * FROM g WHERE city_key IN (SELECT city_key FROM g GROUP BY city_key HAVING COUNT(*) >= 2)
