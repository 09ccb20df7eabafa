WITH sides AS (
    SELECT subject_id, total_paid, unnest(['payday', 'near_rent']) AS effect,
           unnest([is_payday = 1, is_near_rent_due = 1]) AS inside
    FROM dated_orders
    WHERE total_paid IS NOT NULL
), moments AS (
    SELECT subject_id, effect,
           count(*) FILTER (inside) AS n_in, count(*) FILTER (NOT inside) AS n_out,
           avg(total_paid) FILTER (inside) AS mean_in, avg(total_paid) FILTER (NOT inside) AS mean_out,
           var_samp(total_paid) FILTER (inside) / n_in AS a,
           var_samp(total_paid) FILTER (NOT inside) / n_out AS b
    FROM sides
    GROUP BY subject_id, effect
)
SELECT * EXCLUDE (a, b),
       CASE WHEN a + b > 0 THEN (mean_in - mean_out) / sqrt(a + b) END AS t_stat,
       CASE WHEN a + b > 0 THEN (a + b) ^ 2 / (a ^ 2 / (n_in - 1) + b ^ 2 / (n_out - 1)) END
           AS degrees_freedom
FROM moments
