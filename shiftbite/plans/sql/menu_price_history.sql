WITH listings AS (
    SELECT restaurant, item_name, listed_at AS valid_from, max(item_price) AS item_price
    FROM menu_values
    WHERE restaurant IS NOT NULL AND item_name IS NOT NULL AND item_price IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT *
    FROM listings
    QUALIFY item_price IS DISTINCT FROM
            lag(item_price) OVER (PARTITION BY restaurant, item_name ORDER BY valid_from)
)
SELECT restaurant, item_name, valid_from,
       lead(valid_from) OVER (PARTITION BY restaurant, item_name ORDER BY valid_from) AS valid_to,
       item_price, valid_to IS NULL AS is_current
FROM changes
