SELECT source_no, source_seq, shift_type, shift_end_dt,
       is_workday, mins_after_shift_end, is_after_shift
FROM enriched_orders
