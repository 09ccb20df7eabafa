SELECT source_no, source_seq, o.subject_id, o.ordered_time, total_paid,
       shift_type, shift_start_dt, shift_end_dt
FROM shift_interval_join
JOIN dated_orders o USING (source_no, source_seq)
