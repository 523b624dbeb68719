-- Every value of every text column of the four tables with its count.
SELECT 'providers' AS table_name, 'name' AS column_name, name AS value, COUNT(*) AS n FROM providers GROUP BY name
UNION ALL SELECT 'providers', 'type', type, COUNT(*) FROM providers GROUP BY type
UNION ALL SELECT 'providers', 'address', address, COUNT(*) FROM providers GROUP BY address
UNION ALL SELECT 'providers', 'city', city, COUNT(*) FROM providers GROUP BY city
UNION ALL SELECT 'providers', 'contact', contact, COUNT(*) FROM providers GROUP BY contact
UNION ALL SELECT 'receivers', 'name', name, COUNT(*) FROM receivers GROUP BY name
UNION ALL SELECT 'receivers', 'type', type, COUNT(*) FROM receivers GROUP BY type
UNION ALL SELECT 'receivers', 'city', city, COUNT(*) FROM receivers GROUP BY city
UNION ALL SELECT 'receivers', 'contact', contact, COUNT(*) FROM receivers GROUP BY contact
UNION ALL SELECT 'food_listings', 'food_name', food_name, COUNT(*) FROM food_listings GROUP BY food_name
UNION ALL SELECT 'food_listings', 'provider_type', provider_type, COUNT(*) FROM food_listings GROUP BY provider_type
UNION ALL SELECT 'food_listings', 'location', location, COUNT(*) FROM food_listings GROUP BY location
UNION ALL SELECT 'food_listings', 'food_type', food_type, COUNT(*) FROM food_listings GROUP BY food_type
UNION ALL SELECT 'food_listings', 'meal_type', meal_type, COUNT(*) FROM food_listings GROUP BY meal_type
UNION ALL SELECT 'claims', 'status', status, COUNT(*) FROM claims GROUP BY status
