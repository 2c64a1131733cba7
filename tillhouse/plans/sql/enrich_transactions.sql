SELECT order_id, order_date, product_id, customer_id, customer_name, gender,
       coalesce(quantity, 0) AS quantity, product_name, product_price, supplier_id, supplier_name,
       store_id, store_name, (coalesce(quantity, 0) * product_price::DECIMAL(20, 2))::DECIMAL(20, 2) AS sale
FROM {{dated_transactions}} JOIN {{product_catalogue}} USING (product_id)
