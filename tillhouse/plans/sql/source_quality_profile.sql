SELECT table_name, column_name, row_count, row_count - filled AS null_count, distinct_count, blank_count,
       longest::INT AS max_length, too_long_count
FROM (
    SELECT 'sales_transactions', 'order_id', count(*), count(order_id), count(DISTINCT order_id), 0, NULL, 0
    FROM sales_transactions UNION ALL
    SELECT 'sales_transactions', 'order_date', count(*), count(order_date), count(DISTINCT order_date),
           count(*) FILTER (trim(order_date, ' ') = ''), max(length(order_date)), 0
    FROM sales_transactions UNION ALL
    SELECT 'sales_transactions', 'product_id', count(*), count(product_id), count(DISTINCT product_id), 0, NULL, 0
    FROM sales_transactions UNION ALL
    SELECT 'sales_transactions', 'customer_id', count(*), count(customer_id), count(DISTINCT customer_id), 0, NULL, 0
    FROM sales_transactions UNION ALL
    SELECT 'sales_transactions', 'customer_name', count(*), count(customer_name), count(DISTINCT customer_name),
           count(*) FILTER (trim(customer_name, ' ') = ''), max(length(customer_name)), count(*) FILTER (length(customer_name) > 255)
    FROM sales_transactions UNION ALL
    SELECT 'sales_transactions', 'gender', count(*), count(gender), count(DISTINCT gender),
           count(*) FILTER (trim(gender, ' ') = ''), max(length(gender)), count(*) FILTER (length(gender) > 10)
    FROM sales_transactions UNION ALL
    SELECT 'sales_transactions', 'quantity', count(*), count(quantity), count(DISTINCT quantity), 0, NULL, 0
    FROM sales_transactions UNION ALL
    SELECT 'master_data', 'product_id', count(*), count(product_id), count(DISTINCT product_id), 0, NULL, 0
    FROM master_data UNION ALL
    SELECT 'master_data', 'product_name', count(*), count(product_name), count(DISTINCT product_name),
           count(*) FILTER (trim(product_name, ' ') = ''), max(length(product_name)), count(*) FILTER (length(product_name) > 255)
    FROM master_data UNION ALL
    SELECT 'master_data', 'product_price', count(*), count(product_price), count(DISTINCT product_price),
           count(*) FILTER (trim(product_price, ' ') = ''), max(length(product_price)), 0
    FROM master_data UNION ALL
    SELECT 'master_data', 'supplier_id', count(*), count(supplier_id), count(DISTINCT supplier_id), 0, NULL, 0
    FROM master_data UNION ALL
    SELECT 'master_data', 'supplier_name', count(*), count(supplier_name), count(DISTINCT supplier_name),
           count(*) FILTER (trim(supplier_name, ' ') = ''), max(length(supplier_name)), count(*) FILTER (length(supplier_name) > 255)
    FROM master_data UNION ALL
    SELECT 'master_data', 'store_id', count(*), count(store_id), count(DISTINCT store_id), 0, NULL, 0
    FROM master_data UNION ALL
    SELECT 'master_data', 'store_name', count(*), count(store_name), count(DISTINCT store_name),
           count(*) FILTER (trim(store_name, ' ') = ''), max(length(store_name)), count(*) FILTER (length(store_name) > 255)
    FROM master_data
) profile(table_name, column_name, row_count, filled, distinct_count, blank_count, longest, too_long_count)
