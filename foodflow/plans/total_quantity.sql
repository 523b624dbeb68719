-- Total listed quantity.
SELECT CAST(SUM(quantity) AS BIGINT) AS total_food_quantity FROM food_listings
