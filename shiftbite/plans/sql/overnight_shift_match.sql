SELECT source_no, source_seq, o.subject_id, ordered_time,
       shift_date, shift_type, shift_start_dt, shift_end_dt,
       coalesce(shift_date < order_date, false)::INT AS is_overnight_match
FROM dated_orders o
LEFT JOIN shift_intervals s
  ON s.subject_id = o.subject_id
 AND (ordered_time BETWEEN shift_start_dt AND shift_end_dt
      OR shift_type = 'day off' AND shift_date = order_date)
QUALIFY row_number() OVER (PARTITION BY source_no, source_seq
                           ORDER BY shift_start_dt DESC NULLS LAST, shift_end_dt, shift_type) = 1
