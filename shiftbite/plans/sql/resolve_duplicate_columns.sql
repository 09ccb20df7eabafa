SELECT subject_id, shift_date, shift_start, shift_end, shift_type, shift_hours
FROM roster_rows
