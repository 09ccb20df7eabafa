-- The menu lines with their cells read.
WITH trimmed AS (
    SELECT listed_at,
           regexp_replace(COLUMNS(* EXCLUDE (listed_at)), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM menu_items
), parsed AS (
    SELECT listed_at,
           nullif(regexp_replace(COLUMNS('restaurant|item_name|tags'),
                                 '^(#N/A|N/A|n/a|NA|NULL|null|NaN|nan|None)$', ''), ''),
           TRY_CAST(regexp_extract(price, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS amount
    FROM trimmed
)
SELECT restaurant, item_name, tags, CASE WHEN isfinite(amount) THEN amount END AS item_price,
       listed_at, lower(concat_ws(' ', item_name, tags)) AS search_text
FROM parsed
