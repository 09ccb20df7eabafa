WITH flagged AS (
    SELECT restaurant, item_name, max(spicy + noodles + rice + fried + soup + vegan) > 0 AS has_flag
    FROM menu_features
    WHERE restaurant IS NOT NULL AND item_name IS NOT NULL
    GROUP BY ALL
), worded AS (
    SELECT restaurant, item_name, regexp_extract_all(lower(item_name), '\pL+') AS words,
           has_flag OR EXISTS (
               SELECT 1 FROM synonym_menu_labels s
               WHERE s.restaurant = f.restaurant AND s.item_name = f.item_name) AS covered
    FROM flagged f
), phrased AS (
    SELECT DISTINCT restaurant, item_name, covered, array_to_string(words[i:i + n], ' ') AS phrase
    FROM worded, unnest(range(1, len(words) + 1)) starts(i), range(3) lengths(n)
    WHERE i + n <= len(words)
), menus AS (
    SELECT phrase, restaurant, count(*) AS dishes, count(*) FILTER (NOT covered) AS uncovered
    FROM phrased
    GROUP BY ALL
), demand AS (
    SELECT restaurant, count(*) AS orders FROM named_orders GROUP BY ALL
)
SELECT phrase, sum(dishes)::BIGINT AS dishes, sum(uncovered)::BIGINT AS uncovered_dishes,
       sum(uncovered) / sum(dishes) AS uncovered_share,
       count(*) FILTER (uncovered > 0) AS restaurants,
       coalesce(sum(orders) FILTER (uncovered > 0), 0)::BIGINT AS orders
FROM menus
LEFT JOIN demand USING (restaurant)
GROUP BY phrase
HAVING sum(uncovered) > 0
