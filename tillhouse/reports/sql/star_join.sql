SELECT transaction_id, order_date, order_id, customer_id, customer_name, gender, product_id, product_name,
       product_price, store_id, store_name, supplier_id, supplier_name, sale
FROM sales_fact JOIN date_dimension USING (date_id) JOIN order_dimension USING (order_id)
JOIN customer_dimension USING (customer_id) JOIN product_dimension USING (product_id)
JOIN store_dimension USING (store_id) JOIN supplier_dimension USING (supplier_id)
