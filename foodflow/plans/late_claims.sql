-- Claims made after midnight at the start of the listing's expiry day.
SELECT COUNT(*) AS late_claims
FROM claims c JOIN food_listings f ON c.food_id = f.food_id
WHERE c.timestamp > CAST(f.expiry_date AS TIMESTAMP)
