-- Per expiry weekday: quantity over listing x completed-claim pairs minus completed pairs.
SELECT rpad(dayname(f.expiry_date), 9, ' ') AS day_of_week,
       CAST(SUM(f.quantity) - COUNT(c.claim_id) AS BIGINT) AS unclaimed_quantity
FROM food_listings f LEFT JOIN claims c ON f.food_id = c.food_id AND c.status = 'Completed'
GROUP BY rpad(dayname(f.expiry_date), 9, ' ')
