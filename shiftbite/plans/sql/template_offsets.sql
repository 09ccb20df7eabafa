SELECT source_no, source_seq, mins_after_shift_end,
       mins_after_shift_end_fixed, mins_from_shift_start_fixed, is_after_shift_fixed
FROM enriched_orders
JOIN template_shift_timing USING (source_no, source_seq)
