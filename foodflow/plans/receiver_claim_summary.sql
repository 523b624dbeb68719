-- One row per receiver with claim counts, completed quantity and claim time range.
SELECT r.receiver_id, r.name, r.type, r.city,
       COUNT(c.claim_id) AS n_claims,
       COUNT(CASE WHEN c.status = 'Completed' THEN 1 END) AS n_completed,
       CAST((SELECT SUM(f.quantity) FROM claims c2 JOIN food_listings f ON c2.food_id = f.food_id
             WHERE c2.receiver_id = r.receiver_id AND c2.status = 'Completed') AS BIGINT) AS completed_quantity,
       MIN(c.timestamp) AS first_claim_at, MAX(c.timestamp) AS last_claim_at
FROM receivers r LEFT JOIN claims c ON c.receiver_id = r.receiver_id
GROUP BY r.receiver_id, r.name, r.type, r.city
