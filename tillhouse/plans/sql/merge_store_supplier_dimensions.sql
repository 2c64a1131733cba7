SELECT 'store' AS dimension_name, store_id AS member_id, store_name AS member_name, false AS is_new
FROM store_dimension
UNION ALL
SELECT 'store', *, true FROM {{loaded_stores}} ANTI JOIN store_dimension USING (store_id)
UNION ALL
SELECT 'supplier', *, false FROM supplier_dimension
UNION ALL
SELECT 'supplier', *, true FROM {{loaded_suppliers}} ANTI JOIN supplier_dimension USING (supplier_id)
