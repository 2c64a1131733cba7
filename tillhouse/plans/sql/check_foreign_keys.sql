SELECT column_name, missing_key, count(*) AS fact_rows
FROM (
    SELECT 'date_id', date_id FROM sales_fact ANTI JOIN date_dimension USING (date_id) UNION ALL
    SELECT 'order_id', order_id FROM sales_fact ANTI JOIN order_dimension USING (order_id) UNION ALL
    SELECT 'customer_id', customer_id FROM sales_fact ANTI JOIN customer_dimension USING (customer_id) UNION ALL
    SELECT 'product_id', product_id FROM sales_fact ANTI JOIN product_dimension USING (product_id) UNION ALL
    SELECT 'store_id', store_id FROM sales_fact ANTI JOIN store_dimension USING (store_id) UNION ALL
    SELECT 'supplier_id', supplier_id FROM sales_fact ANTI JOIN supplier_dimension USING (supplier_id)
) unknown_keys(column_name, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
