SELECT product_id, product_price, price_valid, update_id, received_at
FROM (SELECT * FROM {{priced_updates}} UNION ALL BY NAME SELECT * FROM {{product_catalogue}})
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY received_at DESC NULLS LAST, update_id DESC) = 1
