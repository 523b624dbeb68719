-- Listings whose food type is 'Vegan' or null.
SELECT * FROM food_listings WHERE food_type = 'Vegan' OR food_type IS NULL
