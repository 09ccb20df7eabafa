SELECT DISTINCT a.subject_id, a.shift_start_dt AS first_start, a.shift_end_dt AS first_end,
       b.shift_start_dt AS second_start, b.shift_end_dt AS second_end,
       date_diff('second', second_start, least(first_end, second_end)) / 60 AS overlap_minutes
FROM shift_intervals a
JOIN shift_intervals b
  ON a.subject_id = b.subject_id AND b.shift_start_dt < a.shift_end_dt
 AND (a.shift_start_dt, a.shift_end_dt) < (b.shift_start_dt, b.shift_end_dt)
