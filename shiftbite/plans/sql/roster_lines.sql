-- Every roster line with its date, type, stated hours, and clocks in seconds since midnight.
WITH trimmed AS (
    SELECT subject_id, saved_at,
           regexp_replace(COLUMNS('^shift_(date|type|hours)$'),
                          '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
           regexp_extract(upper(regexp_replace(COLUMNS('^shift_(start|end)$'),
                                               '[.\t-\r\x85\pZ]', '', 'g')),
                          '^((0?[1-9]|1[0-2])(:[0-5]\d)?[AP]M|([01]?\d|2[0-3])(:[0-5]\d){1,2})$')
    FROM roster_rows
), parsed AS (
    SELECT * EXCLUDE (shift_start, shift_end),
           epoch(try_strptime(COLUMNS('^shift_(start|end)$'),
                              ['%I%p', '%I:%M%p', '%H:%M', '%H:%M:%S'])::TIME)::INT,
           try_strptime(regexp_extract(shift_date,
                                       '^(\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4}|\d{4}-\d\d?-\d\d?)$'),
                        ['%d/%m/%Y', '%d-%m-%Y', '%Y-%m-%d'])::DATE AS written_date,
           TRY_CAST(regexp_extract(shift_hours, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
               AS written_hours
    FROM trimmed
)
SELECT subject_id, saved_at,
       CASE WHEN year(written_date) BETWEEN 1678 AND 2261 THEN written_date END AS shift_date,
       CASE WHEN shift_type NOT IN ('', '#N/A', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None')
            THEN lower(shift_type) ELSE 'unknown' END AS shift_type,
       shift_start AS start_seconds, shift_end AS end_seconds,
       CASE WHEN isfinite(written_hours) THEN written_hours END AS stated_hours
FROM parsed
