WITH marked AS (
    SELECT subject_id, ordered_time, total_paid,
           coalesce(ordered_time - lag(ordered_time) OVER (PARTITION BY subject_id ORDER BY ordered_time)
                        > INTERVAL 30 MINUTE, true) AS starts_meal
    FROM dated_orders
), numbered AS (
    SELECT *, sum(starts_meal::INT) OVER (PARTITION BY subject_id ORDER BY ordered_time) AS meal_no
    FROM marked
)
SELECT subject_id, min(ordered_time) AS meal_start, max(ordered_time) AS meal_end,
       count(*) AS orders, coalesce(sum(total_paid), 0) AS spend
FROM numbered
GROUP BY subject_id, meal_no
