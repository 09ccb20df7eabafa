SELECT source_no, source_seq, ordered_time, order_date, order_hour, order_weekday, is_weekend
FROM named_orders
