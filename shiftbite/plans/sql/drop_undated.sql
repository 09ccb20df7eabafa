SELECT source_no, source_seq, ordered_time
FROM dated_orders
