SELECT * FROM {{priced_updates}}
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY received_at, update_id) = 1
