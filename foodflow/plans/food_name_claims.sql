-- Claims per food name.
SELECT f.food_name, COUNT(*) AS number_of_claims
FROM claims c JOIN food_listings f ON c.food_id = f.food_id
GROUP BY f.food_name
