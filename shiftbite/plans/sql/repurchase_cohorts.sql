WITH visits AS (
    SELECT subject_id, restaurant, order_date,
           min(order_date) OVER (PARTITION BY subject_id, restaurant) AS first_date,
           strftime(first_date, '%Y-%m') AS cohort_month
    FROM dated_orders
    WHERE restaurant <> 'Unknown'
), sizes AS (
    SELECT cohort_month, count(DISTINCT (subject_id, restaurant)) AS cohort_pairs
    FROM visits
    GROUP BY ALL
)
SELECT cohort_month, date_diff('month', first_date, order_date)::INT AS month_offset, cohort_pairs,
       count(DISTINCT (subject_id, restaurant)) AS active_pairs,
       active_pairs / cohort_pairs AS retention
FROM visits
JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
