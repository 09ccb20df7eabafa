WITH levels AS (
    SELECT subject_id, spend, unnest(['day_type', 'weekday', 'weekend']) AS factor,
           unnest([day_type, weekday::TEXT, (weekday >= 5)::TEXT]) AS level
    FROM person_day_context
), residuals AS (
    SELECT *, spend - avg(spend) OVER (PARTITION BY subject_id, factor, level) AS from_level,
           spend - avg(spend) OVER (PARTITION BY subject_id, factor) AS from_overall
    FROM levels
)
SELECT subject_id, factor, count(*) AS person_days, count(DISTINCT level) AS group_count,
       CASE WHEN max(spend) - min(spend) > 1e-9 THEN sum(from_level ^ 2) / sum(from_overall ^ 2) END
           AS unexplained_share
FROM residuals
GROUP BY ALL
