WITH held AS (
    SELECT s.*, count(o.source_seq) AS placed
    FROM (SELECT DISTINCT subject_id, shift_type, shift_start_dt, shift_end_dt
          FROM shift_intervals
          WHERE shift_end_dt IS NOT NULL) s
    LEFT JOIN dated_orders o
      ON o.subject_id = s.subject_id AND ordered_time BETWEEN shift_start_dt AND shift_end_dt
    GROUP BY ALL
)
SELECT shift_type, count(*) AS shifts, count(*) FILTER (placed > 0) AS shifts_with_order,
       sum(date_diff('second', shift_start_dt, shift_end_dt)) / 3600 AS interval_hours,
       sum(placed)::BIGINT AS orders, 100 * sum(placed) / interval_hours AS orders_per_100_hours
FROM held
GROUP BY shift_type
