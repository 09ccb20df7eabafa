WITH loaded AS (
    SELECT *, date_trunc('quarter', exported_at)::DATE AS load_start,
           row_number() OVER (ORDER BY load_start, source_no, source_seq) AS arrival
    FROM named_orders
), firsts AS (
    SELECT *, min(arrival) OVER (PARTITION BY platform) AS first_platform,
           min(arrival) OVER (PARTITION BY restaurant) AS first_restaurant,
           min(arrival) FILTER (order_date IS NOT NULL) OVER (PARTITION BY order_date) AS first_date
    FROM loaded
)
SELECT source_no, source_seq, subject_id, load_start, platform, restaurant, order_date,
       dense_rank() OVER (ORDER BY first_platform) AS platform_id,
       dense_rank() OVER (ORDER BY first_restaurant) AS restaurant_id,
       CASE WHEN order_date IS NOT NULL THEN dense_rank() OVER (ORDER BY first_date NULLS LAST) END
           AS date_id,
       total_paid
FROM firsts
