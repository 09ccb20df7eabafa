WITH counts AS (
    SELECT restaurant, term, count(*) AS term_count
    FROM (SELECT restaurant, unnest(regexp_extract_all(search_text, '\pL+')) AS term FROM menu_values)
    WHERE restaurant IS NOT NULL
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY term) AS restaurants_with_term,
       term_count / sum(term_count) OVER (PARTITION BY restaurant)
           * (1 + ln((SELECT count(DISTINCT restaurant) FROM counts) / restaurants_with_term)) AS weight
FROM counts
