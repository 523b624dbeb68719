-- Top 5 receiver names by claims.
SELECT r.name AS receiver_name, COUNT(*) AS total_claims
FROM claims c JOIN receivers r ON c.receiver_id = r.receiver_id
GROUP BY r.name
ORDER BY total_claims DESC, receiver_name ASC NULLS LAST
LIMIT 5
