SELECT source_no, source_seq, shift_type, shift_type_norm, t.shift_start_dt, t.shift_end_dt
FROM enriched_orders
JOIN template_shift_timing t USING (source_no, source_seq)
