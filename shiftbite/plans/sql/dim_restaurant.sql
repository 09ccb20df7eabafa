SELECT restaurant, row_number() OVER (ORDER BY min([source_no, source_seq])) AS restaurant_id
FROM named_orders
GROUP BY restaurant
