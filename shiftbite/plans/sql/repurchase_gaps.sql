SELECT source_no, source_seq, subject_id, restaurant, ordered_time,
       lag(ordered_time) OVER (PARTITION BY subject_id, restaurant
                               ORDER BY ordered_time, source_no, source_seq) AS prev_time,
       date_diff('second', prev_time, ordered_time) / 86400 AS repurchase_gap_days
FROM dated_orders
