-- Every non-null time cell, repaired step by step and then parsed.
WITH cells AS (
    SELECT source_no, source_seq, 'ordered_time' AS field, ordered_time AS raw_text FROM export_values
    UNION ALL
    SELECT source_no, source_seq, 'delivered_time', delivered_time FROM export_values
), repaired AS (
    SELECT *,
           regexp_replace(raw_text, '[^0-9:/\-\t-\r\x85\pZ]', ':', 'g') AS with_colons,
           regexp_replace(with_colons, ':+', ':', 'g') AS single_colons,
           regexp_replace(single_colons, '^(\d\d/\d\d/\d{4})(\d)', '\1 \2') AS repaired_text,
           regexp_replace(repaired_text, '[\t-\r\x85\pZ]+', ' ', 'g') AS spaced
    FROM cells
    WHERE raw_text IS NOT NULL
), parsed AS (
    SELECT *,
           try_strptime(spaced, ['%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S', '%d-%m-%Y %H:%M',
                                 '%d-%m-%Y %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) AS moment,
           regexp_full_match(spaced, '(\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4}|\d{4}-\d\d?-\d\d?) '
                                     || '([01]?\d|2[0-3]):[0-5]?\d(:[0-5]?\d)?') AS well_formed
    FROM repaired
)
SELECT source_no, source_seq, field, raw_text, repaired_text,
       CASE WHEN well_formed AND year(moment) BETWEEN 1678 AND 2261 THEN moment END AS parsed_time
FROM parsed
