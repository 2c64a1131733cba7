SELECT dimension_name, member_id, count(DISTINCT description) AS version_count, count(*) AS row_count
FROM (
    SELECT 'customer', customer_id, [customer_name, gender] FROM sales_transactions UNION ALL
    SELECT 'product', product_id, [product_name, product_price] FROM master_data UNION ALL
    SELECT 'store', store_id, [store_name] FROM master_data UNION ALL
    SELECT 'supplier', supplier_id, [supplier_name] FROM master_data
) described(dimension_name, member_id, description)
WHERE member_id IS NOT NULL
GROUP BY ALL
HAVING version_count > 1
