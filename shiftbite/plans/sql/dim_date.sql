SELECT order_date, row_number() OVER (ORDER BY min([source_no, source_seq])) AS date_id,
       year(order_date)::INT AS year, month(order_date)::INT AS month, weekday, is_weekend
FROM dated_orders
GROUP BY order_date, weekday, is_weekend
