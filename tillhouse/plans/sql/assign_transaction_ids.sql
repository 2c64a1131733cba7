SELECT (SELECT coalesce(max(transaction_id), 0) FROM sales_fact) + row_number() OVER (
           ORDER BY order_id, order_date, product_id, customer_id, customer_name, gender, quantity
       ) AS transaction_id, *
FROM sales_transactions
