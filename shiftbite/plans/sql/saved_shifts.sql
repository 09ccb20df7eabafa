-- The shift of every dated roster line, with the time at which the line was saved.
WITH timed AS (
    SELECT *, shift_type <> 'day off' AND start_seconds + end_seconds IS NOT NULL AS has_bounds,
           end_seconds + CASE WHEN end_seconds <= start_seconds THEN 86400 ELSE 0 END AS until
    FROM roster_lines
    WHERE shift_date IS NOT NULL
)
SELECT subject_id, shift_date, shift_type,
       CASE WHEN has_bounds THEN shift_date + to_seconds(start_seconds) END AS shift_start_dt,
       CASE WHEN has_bounds THEN shift_date + to_seconds(until) END AS shift_end_dt,
       coalesce(stated_hours, date_diff('second', shift_start_dt, shift_end_dt) / 3600) AS work_hours,
       saved_at
FROM timed
