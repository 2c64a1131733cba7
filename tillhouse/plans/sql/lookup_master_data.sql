SELECT product_id, match_rank, product_name, product_price, supplier_id, supplier_name, store_id, store_name
FROM {{ranked_master_rows}}
WHERE match_rank <= 10 AND product_id IN (SELECT product_id FROM sales_transactions)
