-- Both exports, with every text cell trimmed and missing-value markers as null.
WITH united AS (
    SELECT 1 AS source_no, * FROM forkwing_export
    UNION ALL BY NAME
    SELECT 2 AS source_no, 'peckish otter' AS platform, * FROM otter_export
), trimmed AS (
    SELECT source_no, source_seq, subject_id, exported_at,
           regexp_replace(COLUMNS(* EXCLUDE (source_no, source_seq, subject_id, exported_at)),
                          '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM united
)
SELECT source_no, source_seq, subject_id, exported_at,
       nullif(regexp_replace(COLUMNS(* EXCLUDE (source_no, source_seq, subject_id, exported_at)),
                             '^(#N/A|N/A|n/a|NA|NULL|null|NaN|nan|None)$', ''), '')
FROM trimmed
