SELECT u.restaurant_name AS raw_text, restaurant, count(*) AS orders
FROM union_sources u
JOIN named_orders USING (source_no, source_seq)
GROUP BY ALL
