WITH checked(table_name, key_column) AS (VALUES
    ('date_dimension', 'date_id'),
    ('order_dimension', 'order_id'),
    ('customer_dimension', 'customer_id'),
    ('product_dimension', 'product_id'),
    ('store_dimension', 'store_id'),
    ('supplier_dimension', 'supplier_id'),
    ('sales_fact', 'transaction_id'),
    ('master_data', 'product_id'),
    ('transaction_feed', 'message_id')
), counts(table_name, key_value, n) AS (
    SELECT 'date_dimension', date_id, count(*) FROM date_dimension GROUP BY 2 UNION ALL
    SELECT 'order_dimension', order_id, count(*) FROM order_dimension GROUP BY 2 UNION ALL
    SELECT 'customer_dimension', customer_id, count(*) FROM customer_dimension GROUP BY 2 UNION ALL
    SELECT 'product_dimension', product_id, count(*) FROM product_dimension GROUP BY 2 UNION ALL
    SELECT 'store_dimension', store_id, count(*) FROM store_dimension GROUP BY 2 UNION ALL
    SELECT 'supplier_dimension', supplier_id, count(*) FROM supplier_dimension GROUP BY 2 UNION ALL
    SELECT 'sales_fact', transaction_id, count(*) FROM sales_fact GROUP BY 2 UNION ALL
    SELECT 'master_data', product_id, count(*) FROM master_data GROUP BY 2 UNION ALL
    SELECT 'transaction_feed', message_id, count(*) FROM transaction_feed GROUP BY 2
)
SELECT table_name, key_column, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (key_value IS NULL), 0)::BIGINT AS null_keys,
       count(key_value) FILTER (n > 1) AS repeated_keys,
       row_count - null_keys - count(key_value) AS surplus_rows,
       null_keys = 0 AND repeated_keys = 0 AS passed
FROM checked LEFT JOIN counts USING (table_name)
GROUP BY table_name, key_column
