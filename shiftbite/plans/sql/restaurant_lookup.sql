SELECT source_no, source_seq, restaurant_id, restaurant
FROM star_schema
