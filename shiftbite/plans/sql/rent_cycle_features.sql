SELECT source_no, source_seq, d.order_date, day_of_month, coalesce(is_rent_due, 0) AS is_rent_due,
       days_to_rent_due, coalesce(is_near_rent_due, 0) AS is_near_rent_due
FROM clean_orders
LEFT JOIN dated_orders d USING (source_no, source_seq)
