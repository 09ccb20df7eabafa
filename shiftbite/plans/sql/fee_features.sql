SELECT source_no, source_seq, delivery_fee, service_fee, total_paid, total_fees, fees_ratio
FROM named_orders
