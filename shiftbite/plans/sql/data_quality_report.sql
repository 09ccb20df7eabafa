WITH counts AS (
    SELECT count(*) AS total_rows, count(COLUMNS(* EXCLUDE (source_no, source_seq, subject_id)))
    FROM clean_orders
)
SELECT column_name, total_rows, total_rows - filled AS missing_rows,
       missing_rows / nullif(total_rows, 0) AS missing_rate,
       row_number() OVER (ORDER BY filled, column_name)::INT AS missing_rank
FROM counts UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (total_rows))))
