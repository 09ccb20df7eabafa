-- The dated orders with all their columns and their work context.
SELECT o.*, shift_type, shift_start_dt, shift_end_dt, work_hours,
       (shift_type IS DISTINCT FROM 'day off')::INT AS is_workday,
       date_diff('second', shift_end_dt, ordered_time) / 60 AS mins_after_shift_end,
       (mins_after_shift_end >= 0)::INT AS is_after_shift
FROM dated_orders o
LEFT JOIN shift_intervals s
  ON s.subject_id = o.subject_id AND shift_date = order_date
 AND (shift_type = 'day off' OR ordered_time BETWEEN shift_start_dt AND shift_end_dt)
QUALIFY row_number() OVER (PARTITION BY source_no, source_seq
                           ORDER BY shift_start_dt DESC NULLS LAST, shift_end_dt, shift_type,
                                    work_hours NULLS LAST) = 1
