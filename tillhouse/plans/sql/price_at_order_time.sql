SELECT message_id, f.product_id, ordered_at, update_id,
       coalesce(u.product_price, c.product_price) AS product_price,
       (coalesce(quantity, 0) * coalesce(u.product_price, c.product_price)::DECIMAL(20, 2))::DECIMAL(20, 2) AS sale
FROM transaction_feed f
LEFT JOIN {{product_catalogue}} c ON c.product_id = f.product_id
LEFT JOIN {{priced_updates}} u ON u.product_id = f.product_id AND u.received_at <= ordered_at
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY u.received_at DESC, update_id DESC) = 1
