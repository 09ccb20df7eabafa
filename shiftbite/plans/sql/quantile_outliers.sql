SELECT source_no, source_seq, delivered_time, delivery_minutes, delivery_minutes_outlier
FROM clean_orders
