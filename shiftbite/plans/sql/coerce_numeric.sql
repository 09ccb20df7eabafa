SELECT source_no, source_seq, u.food_cost, u.delivery_fee, u.service_fee, u.total_paid,
       n.food_cost AS food_cost_number, n.delivery_fee AS delivery_fee_number,
       n.service_fee AS service_fee_number, n.total_paid AS total_paid_number
FROM union_sources u
JOIN export_numbers n USING (source_no, source_seq)
