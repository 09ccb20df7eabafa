WITH running AS (
    SELECT subject_id, order_date - days_since_payday AS pay_week_start, ordered_time, total_paid,
           sum(total_paid) OVER (PARTITION BY subject_id, pay_week_start ORDER BY ordered_time) AS so_far
    FROM dated_orders
    WHERE total_paid > 0
)
SELECT subject_id, pay_week_start, min(ordered_time) FILTER (round(so_far, 2) >= 150) AS reached_at,
       count(*) AS orders, sum(total_paid) AS spend
FROM running
GROUP BY ALL
HAVING round(sum(total_paid), 2) >= 150
