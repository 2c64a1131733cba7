SELECT order_id, order_date, product_id, customer_id, coalesce(quantity, 0) AS quantity,
       CASE WHEN sale IS NULL THEN 'pending' WHEN abs(sale) >= 100000000 THEN 'rejected' ELSE 'loaded' END AS outcome,
       store_id, supplier_id, sale
FROM (
    SELECT *, (coalesce(quantity, 0) * product_price::DECIMAL(20, 2))::DECIMAL(20, 2) AS sale
    FROM {{dated_transactions}} LEFT JOIN {{first_updates}} USING (product_id)
)
ANTI JOIN master_data USING (product_id)
WHERE product_id IS NOT NULL AND order_date IS NOT NULL
