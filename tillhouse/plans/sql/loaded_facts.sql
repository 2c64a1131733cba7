-- The facts that a load writes, apart from the transaction ids that it chooses.
SELECT order_date, order_id, customer_id, product_id, store_id, supplier_id, sale::DECIMAL(10, 2) AS sale
FROM {{loaded_rows}}
