SELECT source_no, source_seq, shift_type, shift_start_dt, shift_end_dt, work_hours
FROM enriched_orders
