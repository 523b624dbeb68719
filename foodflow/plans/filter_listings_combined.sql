-- Listings with quantity 10-50, expiry in June 2026, and lunch or dinner.
SELECT * FROM food_listings
WHERE quantity BETWEEN 10 AND 50
  AND expiry_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
  AND meal_type IN ('Lunch', 'Dinner')
