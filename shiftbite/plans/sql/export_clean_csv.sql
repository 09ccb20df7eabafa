SELECT source_no, source_seq, subject_id,
       strftime(ordered_time, '%d/%m/%Y %H:%M') AS ordered_time,
       strftime(delivered_time, '%d/%m/%Y %H:%M') AS delivered_time,
       restaurant_name, deliver_address, total_paid, delivery_time_bad
FROM clean_orders
