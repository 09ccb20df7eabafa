-- Without the person key, which depends on the secret.
WITH addresses AS (
    SELECT subject_id, lower(deliver_address) AS address,
           row_number() OVER (PARTITION BY subject_id ORDER BY min([source_no, source_seq])) AS address_no
    FROM named_orders
    WHERE deliver_address IS NOT NULL
    GROUP BY 1, 2
)
SELECT source_no, source_seq, platform, restaurant, order_date, total_paid,
       nullif(regexp_replace(regexp_replace(lower(payment_type), '[0-9]', '', 'g'),
                             '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS payment_method,
       address_no
FROM named_orders o
LEFT JOIN addresses a ON a.subject_id = o.subject_id AND a.address = lower(o.deliver_address)
