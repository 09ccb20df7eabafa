SELECT DISTINCT source_no, subject_id, order_number, restaurant, ordered_time, total_paid
FROM dated_orders
