WITH days AS (
    SELECT subject_id, shift_date,
           coalesce(first(shift_type ORDER BY shift_start_dt NULLS LAST, shift_type)
                        FILTER (shift_type <> 'day off'), 'day off') AS day_type,
           coalesce(sum(work_hours) FILTER (shift_type <> 'day off'), 0) AS work_hours,
           (isodow(shift_date) - 1)::INT AS weekday
    FROM shift_intervals
    GROUP BY subject_id, shift_date
)
SELECT d.*, count(o.source_seq) AS orders, coalesce(sum(total_paid), 0) AS spend
FROM days d
LEFT JOIN dated_orders o ON o.subject_id = d.subject_id AND order_date = shift_date
GROUP BY ALL
