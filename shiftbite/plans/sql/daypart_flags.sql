SELECT source_no, source_seq, order_hour,
       coalesce(order_hour BETWEEN 18 AND 21, false)::INT AS is_dinner, is_late_night
FROM named_orders
