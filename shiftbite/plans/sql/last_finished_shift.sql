WITH ends AS (
    SELECT DISTINCT ON (subject_id, shift_end_dt) subject_id, shift_end_dt, shift_type
    FROM shift_intervals
    WHERE shift_end_dt IS NOT NULL
    ORDER BY shift_start_dt DESC, shift_type
)
SELECT source_no, source_seq, o.subject_id, ordered_time, shift_type, shift_end_dt,
       date_diff('second', shift_end_dt, ordered_time) / 60 AS mins_since_shift_end,
       coalesce(mins_since_shift_end <= 180, false)::INT AS is_post_shift
FROM dated_orders o
ASOF LEFT JOIN ends e ON e.subject_id = o.subject_id AND ordered_time >= shift_end_dt
