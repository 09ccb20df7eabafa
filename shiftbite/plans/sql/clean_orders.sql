WITH checked AS (
    SELECT *,
           coalesce(delivered_time < ordered_time, false) AS delivery_before_order,
           (year(delivered_time) - year(ordered_time))::INT AS year_diff,
           year_diff IS DISTINCT FROM 0 AS year_mismatch,
           delivery_before_order OR coalesce(abs(year_diff) >= 2, false) AS delivery_time_bad,
           CASE WHEN NOT delivery_time_bad
                THEN date_diff('second', ordered_time, delivered_time) / 60 END AS delivery_minutes
    FROM parsed_exports
), capped AS (
    SELECT *,
           coalesce(delivery_minutes > (SELECT quantile_cont(delivery_minutes, 0.995) FROM checked),
                    false) AS delivery_minutes_outlier
    FROM checked
)
SELECT * REPLACE (
           date_trunc('minute', ordered_time) AS ordered_time,
           CASE WHEN NOT (delivery_time_bad OR delivery_minutes_outlier)
                THEN date_trunc('minute', delivered_time) END AS delivered_time),
       ordered_time::DATE AS order_date,
       hour(ordered_time)::INT AS order_hour,
       dayname(ordered_time) AS order_weekday
FROM capped
