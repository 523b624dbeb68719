-- Listings with quantity in [5, 20].
SELECT * FROM food_listings WHERE quantity BETWEEN 5 AND 20
