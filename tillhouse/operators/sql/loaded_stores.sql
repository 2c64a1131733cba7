SELECT store_id, left(l.store_name, 255) AS store_name
FROM {{loaded_rows}} l
WHERE store_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY order_date, order_id, l.store_name) = 1
