SELECT supplier_id, left(l.supplier_name, 255) AS supplier_name
FROM {{loaded_rows}} l
WHERE supplier_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY order_date, order_id, l.supplier_name) = 1
