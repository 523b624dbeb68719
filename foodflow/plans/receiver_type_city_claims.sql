-- Claims per receiver type and city.
SELECT r.type AS receiver_type, r.city, COUNT(*) AS claims,
       COUNT(CASE WHEN c.status = 'Completed' THEN 1 END) AS completed
FROM claims c JOIN receivers r ON c.receiver_id = r.receiver_id
GROUP BY r.type, r.city
