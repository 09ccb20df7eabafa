SELECT source_no, source_seq, platform, restaurant, platform_id, restaurant_id, date_id, order_date
FROM star_schema
