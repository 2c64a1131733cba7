SELECT *, false AS is_new FROM product_dimension
UNION ALL
SELECT DISTINCT product_id, left(product_name, 255), product_price, true
FROM {{loaded_rows}} ANTI JOIN product_dimension USING (product_id)
