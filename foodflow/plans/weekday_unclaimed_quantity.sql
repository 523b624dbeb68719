-- Per expiry weekday: quantity over pairs without a claim or with a non-completed one.
SELECT rpad(dayname(f.expiry_date), 9, ' ') AS day_of_week,
       CAST(SUM(f.quantity) AS BIGINT) AS unclaimed_quantity
FROM food_listings f LEFT JOIN claims c ON f.food_id = c.food_id
WHERE c.claim_id IS NULL OR c.status <> 'Completed'
GROUP BY rpad(dayname(f.expiry_date), 9, ' ')
