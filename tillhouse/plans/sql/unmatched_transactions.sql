SELECT * FROM sales_transactions ANTI JOIN master_data USING (product_id)
