SELECT *, date_diff('second', ordered_time, delivered_time) / 60 AS delivery_minutes
FROM mask_flagged
