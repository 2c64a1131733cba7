SELECT order_id, false AS is_new FROM order_dimension
UNION ALL
SELECT DISTINCT order_id, true
FROM {{loaded_rows}} ANTI JOIN order_dimension USING (order_id)
WHERE order_id IS NOT NULL
