SELECT source_no, source_seq, order_date, strftime(order_date, '%Y-%m') AS order_month,
       date_trunc('week', order_date)::DATE AS order_week
FROM clean_orders
