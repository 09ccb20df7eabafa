SELECT f.* EXCLUDE (platform_id, restaurant_id, date_id), items_count
FROM star_schema f
JOIN clean_orders USING (source_no, source_seq)
