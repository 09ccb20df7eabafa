SELECT restaurant, source_no, source_seq, p.* EXCLUDE (restaurant)
FROM named_orders
LEFT JOIN restaurant_profile p USING (restaurant)
