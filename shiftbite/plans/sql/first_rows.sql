SELECT source_no, source_seq, ordered_time, restaurant, total_paid
FROM named_orders
ORDER BY source_no, source_seq
LIMIT 10
