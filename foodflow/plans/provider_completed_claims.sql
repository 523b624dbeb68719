-- The 2 provider names whose listings received most completed claims.
WITH completed AS (
    SELECT food_id, COUNT(*) AS n FROM claims WHERE status = 'Completed' GROUP BY food_id
)
SELECT p.name AS provider_name, CAST(SUM(d.n) AS BIGINT) AS successful_claims
FROM completed d
JOIN food_listings f USING (food_id)
JOIN providers p USING (provider_id)
GROUP BY p.name
ORDER BY successful_claims DESC, provider_name ASC NULLS LAST
LIMIT 2
