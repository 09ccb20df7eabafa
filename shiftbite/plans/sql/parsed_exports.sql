-- Both exports with every cell read as its type, before anything is flagged or masked.
SELECT source_no, source_seq, subject_id, v.platform, v.order_number,
       t.ordered_time, t.delivered_time,
       v.order_status, v.restaurant_name, v.restaurant_category, v.restaurant_type,
       v.payment_type, v.deliver_address,
       n.items_count, n.food_cost, n.service_fee, n.delivery_fee, n.rider_tip,
       n.deposit_return_scheme, n.paid_with_voucher, n.paid_with_visa, n.total_paid,
       v.restaurant_name_1, v.restaurant_category_1, v.restaurant_type_1, n.discount
FROM export_values v
JOIN export_numbers n USING (source_no, source_seq)
LEFT JOIN (
    SELECT source_no, source_seq,
           max(parsed_time) FILTER (field = 'ordered_time') AS ordered_time,
           max(parsed_time) FILTER (field = 'delivered_time') AS delivered_time
    FROM export_times
    GROUP BY ALL
) t USING (source_no, source_seq)
