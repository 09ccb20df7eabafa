WITH mentioned AS (
    SELECT unnest([restaurant_name, restaurant_name_1]) AS restaurant,
           lower(unnest([restaurant_category, restaurant_category_1])) AS category,
           lower(unnest([restaurant_type, restaurant_type_1])) AS shop_type
    FROM export_values
), voted AS (
    SELECT *, count(category) OVER (PARTITION BY restaurant, category) AS for_category,
           count(shop_type) OVER (PARTITION BY restaurant, shop_type) AS for_type
    FROM mentioned
    WHERE restaurant IS NOT NULL
)
SELECT restaurant, count(*) AS mentions,
       first(category ORDER BY for_category DESC, category) AS category,
       first(shop_type ORDER BY for_type DESC, shop_type) AS shop_type,
       max(for_category) AS category_votes
FROM voted
GROUP BY restaurant
