SELECT DISTINCT source_no, source_seq, o.subject_id, ordered_time,
       shift_type, shift_start_dt, shift_end_dt
FROM dated_orders o
JOIN shift_intervals s
  ON s.subject_id = o.subject_id AND shift_date = order_date
 AND ordered_time BETWEEN shift_start_dt AND shift_end_dt
