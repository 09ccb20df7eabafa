SELECT source_no, source_seq, subject_id, restaurant, ordered_time, order_number, exported_at,
       delivery_minutes, total_paid, count(*) OVER same_order AS versions,
       min(exported_at) OVER same_order AS first_exported_at
FROM dated_orders
WINDOW same_order AS (PARTITION BY source_no, subject_id, restaurant, ordered_time, order_number)
QUALIFY row_number() OVER (same_order ORDER BY exported_at DESC, source_seq DESC) = 1
