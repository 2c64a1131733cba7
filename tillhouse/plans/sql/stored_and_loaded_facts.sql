-- What incremental_load_warehouse returns, apart from the transaction ids.
SELECT false AS is_new, order_date, order_id, customer_id, product_id, store_id, supplier_id, sale
FROM sales_fact LEFT JOIN date_dimension USING (date_id)
UNION ALL
SELECT true, * FROM {{loaded_facts}}
