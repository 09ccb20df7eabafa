SELECT source_no, source_seq, subject_id, platform, restaurant, ordered_time, delivery_time_bad,
       delivery_minutes, total_paid,
       CASE WHEN ordered_time IS NULL THEN 'undated'
            WHEN ordered_time > exported_at THEN 'future'
            ELSE 'accepted' END AS outcome
FROM named_orders
