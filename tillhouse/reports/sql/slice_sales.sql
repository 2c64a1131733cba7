-- A name with as many bytes as characters is ASCII, so no other letter can fold into a match.
SELECT transaction_id, order_date, product_id, product_name, store_id, store_name, supplier_id, supplier_name, sale
FROM {{dated_sales}} JOIN product_dimension USING (product_id)
JOIN store_dimension USING (store_id) JOIN supplier_dimension USING (supplier_id)
WHERE lower(supplier_name) = 'dji' AND strlen(supplier_name) = length(supplier_name)
  AND lower(store_name) = 'tech haven' AND strlen(store_name) = length(store_name)
  AND product_id = 101 AND year(order_date) = 2019
