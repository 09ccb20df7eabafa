WITH terms AS (
    SELECT regexp_replace(COLUMNS(*), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') FROM food_terms
), phrases AS (
    SELECT array_to_string(regexp_extract_all(lower(term), '\pL+'), ' ') AS phrase,
           lower(food_label) AS food_label
    FROM terms
    WHERE NOT regexp_full_match(term, '|#N/A|N/A|n/a|NA|NULL|null|NaN|nan|None')
      AND NOT regexp_full_match(food_label, '|#N/A|N/A|n/a|NA|NULL|null|NaN|nan|None')
), texts AS (
    SELECT restaurant, item_name,
           ' ' || array_to_string(regexp_extract_all(search_text, '\pL+'), ' ') || ' ' AS spaced
    FROM menu_values
    WHERE restaurant IS NOT NULL AND item_name IS NOT NULL
)
SELECT restaurant, item_name, food_label,
       string_agg(DISTINCT phrase, ',' ORDER BY phrase) AS matched_terms
FROM texts
JOIN phrases ON phrase <> '' AND contains(spaced, ' ' || phrase || ' ')
GROUP BY ALL
