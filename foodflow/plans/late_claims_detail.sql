-- Claims made after midnight at the start of the expiry day, with minutes late.
SELECT c.claim_id, c.food_id, c.receiver_id, c.status, c.timestamp, f.expiry_date,
       GREATEST(date_diff('minute', CAST(f.expiry_date AS TIMESTAMP), c.timestamp), 1) AS minutes_late
FROM claims c JOIN food_listings f ON c.food_id = f.food_id
WHERE c.timestamp > CAST(f.expiry_date AS TIMESTAMP)
