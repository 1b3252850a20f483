SELECT *, CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_date
FROM complete_feed
QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY arrival_no) = 1
