-- Per month: active, new, retained and lost receivers.
WITH a AS (SELECT DISTINCT receiver_id, CAST(date_trunc('month', timestamp) AS DATE) AS month
           FROM claims WHERE receiver_id IS NOT NULL AND timestamp IS NOT NULL),
     f AS (SELECT receiver_id, MIN(month) AS first_month FROM a GROUP BY receiver_id),
     m AS (SELECT a.month, COUNT(*) AS active_receivers,
                  COUNT(CASE WHEN a.month = f.first_month THEN 1 END) AS new_receivers
           FROM a JOIN f USING (receiver_id) GROUP BY a.month),
     r AS (SELECT a.month, COUNT(*) AS retained_receivers FROM a JOIN a p
             ON a.receiver_id = p.receiver_id AND p.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
           GROUP BY a.month)
SELECT m.month, m.active_receivers, m.new_receivers, COALESCE(r.retained_receivers, 0) AS retained_receivers,
       COALESCE(pm.active_receivers, 0) - COALESCE(r.retained_receivers, 0) AS lost_receivers
FROM m LEFT JOIN r ON m.month = r.month
LEFT JOIN m pm ON pm.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
