SELECT platform, row_number() OVER (ORDER BY min([source_no, source_seq])) AS platform_id
FROM named_orders
GROUP BY platform
