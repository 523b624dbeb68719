-- Per listing location: claims and late claims.
SELECT f.location, COUNT(*) AS claims,
       COUNT(CASE WHEN c.timestamp > CAST(f.expiry_date AS TIMESTAMP) THEN 1 END) AS late_claims,
       COUNT(CASE WHEN c.timestamp > CAST(f.expiry_date AS TIMESTAMP) THEN 1 END) * 1.0 / COUNT(*) AS late_share
FROM claims c JOIN food_listings f ON c.food_id = f.food_id
GROUP BY f.location
