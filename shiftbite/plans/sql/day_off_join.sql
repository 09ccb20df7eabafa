SELECT source_no, source_seq, order_date, shift_type, min(work_hours) AS work_hours
FROM dated_orders o
LEFT JOIN shift_intervals s
  ON s.subject_id = o.subject_id AND shift_date = order_date AND shift_type = 'day off'
GROUP BY ALL
