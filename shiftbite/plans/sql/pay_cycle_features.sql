SELECT source_no, source_seq, d.order_date, weekday, coalesce(is_payday, 0) AS is_payday,
       days_since_payday
FROM clean_orders
LEFT JOIN dated_orders d USING (source_no, source_seq)
