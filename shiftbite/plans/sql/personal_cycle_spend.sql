WITH settled AS (
    SELECT order_date, weekday, total_paid,
           CASE WHEN payday_weekday BETWEEN 0 AND 6 THEN payday_weekday ELSE 4 END AS payday,
           CASE WHEN rent_due_day BETWEEN 1 AND 31 THEN rent_due_day ELSE 30 END AS due_day
    FROM dated_orders
    LEFT JOIN pay_settings USING (subject_id)
    WHERE total_paid IS NOT NULL
), offsets AS (
    SELECT 'pay' AS cycle, (weekday - payday + 7) % 7 AS day_offset, total_paid FROM settled
    UNION ALL
    SELECT 'rent',
           [n FOR n IN range(32)
              IF day(order_date + n::INT) = least(due_day, day(last_day(order_date + n::INT)))][1],
           total_paid
    FROM settled
)
SELECT cycle, day_offset::INT AS day_offset, count(*) AS orders, avg(total_paid) AS mean_paid,
       quantile_cont(total_paid, 0.5) AS median_paid, sum(total_paid) AS sum_paid
FROM offsets
GROUP BY ALL
