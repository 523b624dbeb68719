-- Per food type: hours from completed claims to the start of the expiry day.
SELECT f.food_type, COUNT(*) AS completed_claims,
       AVG(date_diff('minute', c.timestamp, CAST(f.expiry_date AS TIMESTAMP)) / 60.0) AS avg_lead_hours,
       MIN(date_diff('minute', c.timestamp, CAST(f.expiry_date AS TIMESTAMP)) / 60.0) AS min_lead_hours,
       MAX(date_diff('minute', c.timestamp, CAST(f.expiry_date AS TIMESTAMP)) / 60.0) AS max_lead_hours,
       COUNT(CASE WHEN c.timestamp > CAST(f.expiry_date AS TIMESTAMP) THEN 1 END) * 1.0 / COUNT(*) AS late_share
FROM claims c JOIN food_listings f ON c.food_id = f.food_id
WHERE c.status = 'Completed' AND c.timestamp IS NOT NULL AND f.expiry_date IS NOT NULL
GROUP BY f.food_type
