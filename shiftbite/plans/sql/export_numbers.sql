-- The numeric cells of both exports as finite doubles.
WITH parsed AS (
    SELECT source_no, source_seq,
           TRY_CAST(regexp_extract(COLUMNS('count$|cost|fee|tip|deposit|paid'),
                                   '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
    FROM export_values
)
SELECT source_no, source_seq,
       nullif(nullif(COLUMNS(* EXCLUDE (source_no, source_seq)), 'inf'::DOUBLE), '-inf'::DOUBLE)
FROM parsed
