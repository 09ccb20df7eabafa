-- Without the fingerprint, whose text is a free choice.
SELECT source_no, source_seq, subject_id, count(*) OVER alike AS copies,
       row_number() OVER (alike ORDER BY source_seq) AS occurrence,
       min(source_seq) OVER alike AS first_seq
FROM clean_orders
WINDOW alike AS (
    PARTITION BY source_no, subject_id, platform, order_number, ordered_time, delivered_time,
                 order_status, restaurant_name, restaurant_category, restaurant_type, payment_type,
                 deliver_address, items_count, food_cost, service_fee, delivery_fee, rider_tip,
                 deposit_return_scheme, paid_with_voucher, paid_with_visa, total_paid, discount,
                 delivery_before_order, year_diff, delivery_minutes)
QUALIFY copies > 1
