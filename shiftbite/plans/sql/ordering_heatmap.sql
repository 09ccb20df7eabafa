WITH grid AS (
    SELECT (n // 168)::INT AS is_workday, (n // 24 % 7)::INT AS weekday, (n % 24)::INT AS order_hour
    FROM range(336) slots(n)
)
SELECT is_workday, weekday, order_hour,
       CASE WHEN order_hour BETWEEN 18 AND 21 THEN 'dinner'
            WHEN order_hour BETWEEN 6 AND 17 THEN 'day'
            ELSE 'late_night' END AS daypart,
       count(source_seq) AS orders, avg(total_paid) AS aov,
       count(source_seq) / nullif(sum(count(source_seq)) OVER (PARTITION BY is_workday), 0)
           AS order_share
FROM grid
LEFT JOIN enriched_orders USING (is_workday, weekday, order_hour)
GROUP BY is_workday, weekday, order_hour
