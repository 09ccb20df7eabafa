SELECT subject_id, restaurant, count(*) AS orders_cnt,
       row_number() OVER (PARTITION BY subject_id ORDER BY count(*) DESC, restaurant)::INT
           AS restaurant_rank
FROM dated_orders
GROUP BY subject_id, restaurant
