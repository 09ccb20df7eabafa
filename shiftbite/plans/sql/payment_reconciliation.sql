SELECT source_no, source_seq, subject_id, total_paid,
       round(total_paid - food_cost - coalesce(service_fee, 0) - coalesce(delivery_fee, 0)
             - coalesce(rider_tip, 0) - coalesce(deposit_return_scheme, 0) + coalesce(discount, 0),
             2) + 0 AS charge_gap,
       round(total_paid - paid_with_visa - coalesce(paid_with_voucher, 0), 2) + 0 AS tender_gap
FROM clean_orders
WHERE charge_gap <> 0 OR tender_gap <> 0
