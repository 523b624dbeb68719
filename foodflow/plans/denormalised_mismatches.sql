-- Listings whose copied provider type or location disagrees with the provider row.
SELECT f.food_id, f.provider_id, f.provider_type AS listing_provider_type, p.type AS provider_type,
       f.location AS listing_location, p.city AS provider_city,
       f.provider_type IS DISTINCT FROM p.type AS type_differs,
       f.location IS DISTINCT FROM p.city AS city_differs
FROM food_listings f JOIN providers p ON f.provider_id = p.provider_id
WHERE f.provider_type IS DISTINCT FROM p.type OR f.location IS DISTINCT FROM p.city
