SELECT subject_id, saved_at, shift_date, shift_type, shift_start_dt, shift_end_dt, work_hours
FROM saved_shifts
