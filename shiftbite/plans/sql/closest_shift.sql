SELECT source_no, source_seq, shift_type, shift_start_dt, shift_end_dt,
       date_diff('second', shift_start_dt, ordered_time) / 60 AS gap_to_start_min
FROM shift_interval_join
QUALIFY row_number() OVER (PARTITION BY source_no, source_seq
                           ORDER BY gap_to_start_min, shift_end_dt, shift_type) = 1
