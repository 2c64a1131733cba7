SELECT table_name, column_name, column_position, data_type, row_count, row_count - filled AS null_count
FROM (
    SELECT 'date_dimension', 'date_id', 1, 'bigint', count(*), count(date_id) FROM date_dimension UNION ALL
    SELECT 'date_dimension', 'order_date', 2, 'date', count(*), count(order_date) FROM date_dimension UNION ALL
    SELECT 'order_dimension', 'order_id', 1, 'bigint', count(*), count(order_id) FROM order_dimension UNION ALL
    SELECT 'customer_dimension', 'customer_id', 1, 'bigint', count(*), count(customer_id) FROM customer_dimension UNION ALL
    SELECT 'customer_dimension', 'customer_name', 2, 'varchar(255)', count(*), count(customer_name) FROM customer_dimension UNION ALL
    SELECT 'customer_dimension', 'gender', 3, 'varchar(10)', count(*), count(gender) FROM customer_dimension UNION ALL
    SELECT 'product_dimension', 'product_id', 1, 'bigint', count(*), count(product_id) FROM product_dimension UNION ALL
    SELECT 'product_dimension', 'product_name', 2, 'varchar(255)', count(*), count(product_name) FROM product_dimension UNION ALL
    SELECT 'product_dimension', 'product_price', 3, 'decimal(10,2)', count(*), count(product_price) FROM product_dimension UNION ALL
    SELECT 'store_dimension', 'store_id', 1, 'bigint', count(*), count(store_id) FROM store_dimension UNION ALL
    SELECT 'store_dimension', 'store_name', 2, 'varchar(255)', count(*), count(store_name) FROM store_dimension UNION ALL
    SELECT 'supplier_dimension', 'supplier_id', 1, 'bigint', count(*), count(supplier_id) FROM supplier_dimension UNION ALL
    SELECT 'supplier_dimension', 'supplier_name', 2, 'varchar(255)', count(*), count(supplier_name) FROM supplier_dimension UNION ALL
    SELECT 'sales_fact', 'transaction_id', 1, 'bigint', count(*), count(transaction_id) FROM sales_fact UNION ALL
    SELECT 'sales_fact', 'date_id', 2, 'bigint', count(*), count(date_id) FROM sales_fact UNION ALL
    SELECT 'sales_fact', 'order_id', 3, 'bigint', count(*), count(order_id) FROM sales_fact UNION ALL
    SELECT 'sales_fact', 'customer_id', 4, 'bigint', count(*), count(customer_id) FROM sales_fact UNION ALL
    SELECT 'sales_fact', 'product_id', 5, 'bigint', count(*), count(product_id) FROM sales_fact UNION ALL
    SELECT 'sales_fact', 'store_id', 6, 'bigint', count(*), count(store_id) FROM sales_fact UNION ALL
    SELECT 'sales_fact', 'supplier_id', 7, 'bigint', count(*), count(supplier_id) FROM sales_fact UNION ALL
    SELECT 'sales_fact', 'sale', 8, 'decimal(10,2)', count(*), count(sale) FROM sales_fact
) described(table_name, column_name, column_position, data_type, row_count, filled)
