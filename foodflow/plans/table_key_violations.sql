-- Null or repeated keys in the four loaded tables.
SELECT 'providers' AS table_name, provider_id AS key_value, COUNT(*) AS rows,
       CASE WHEN provider_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM providers GROUP BY provider_id HAVING provider_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'receivers', receiver_id, COUNT(*), CASE WHEN receiver_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END
FROM receivers GROUP BY receiver_id HAVING receiver_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'food_listings', food_id, COUNT(*), CASE WHEN food_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END
FROM food_listings GROUP BY food_id HAVING food_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'claims', claim_id, COUNT(*), CASE WHEN claim_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END
FROM claims GROUP BY claim_id HAVING claim_id IS NULL OR COUNT(*) > 1
