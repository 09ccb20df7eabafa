WITH weeks AS (
    SELECT subject_id,
           unnest(generate_series(min(order_date - weekday), max(order_date), INTERVAL 7 DAY))::DATE
               AS week_start
    FROM dated_orders
    GROUP BY subject_id
), totals AS (
    SELECT w.subject_id, week_start, count(o.source_seq) AS orders,
           coalesce(sum(total_paid), 0) AS spend
    FROM weeks w
    LEFT JOIN dated_orders o ON o.subject_id = w.subject_id AND order_date - weekday = week_start
    GROUP BY ALL
)
SELECT *, lag(spend) OVER (PARTITION BY subject_id ORDER BY week_start) AS prev_week_spend
FROM totals
