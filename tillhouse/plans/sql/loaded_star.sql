-- What load_warehouse returns, apart from the transaction ids that it chooses.
SELECT order_date, order_id, customer_id, c.customer_name, c.gender, product_id,
       left(product_name, 255) AS product_name, product_price, store_id, st.store_name,
       supplier_id, su.supplier_name, sale::DECIMAL(10, 2) AS sale
FROM {{loaded_rows}}
LEFT JOIN {{loaded_customers}} c USING (customer_id)
LEFT JOIN {{loaded_stores}} st USING (store_id)
LEFT JOIN {{loaded_suppliers}} su USING (supplier_id)
