WITH runs AS (
    SELECT *, day_type <> 'day off' AS worked,
           shift_date - row_number() OVER (PARTITION BY subject_id, worked ORDER BY shift_date)::INT AS run
    FROM person_day_context
), streaks AS (
    SELECT *,
           worked::INT * row_number() OVER (PARTITION BY subject_id, worked, run ORDER BY shift_date)::INT
               AS streak_day
    FROM runs
)
SELECT streak_day, count(*) AS person_days, count(*) FILTER (orders > 0) AS days_with_order,
       sum(orders)::BIGINT AS orders, avg(spend) AS avg_daily_spend
FROM streaks
GROUP BY streak_day
