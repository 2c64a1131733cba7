SELECT transaction_id, f.product_id, sale, avg_sale
FROM sales_fact f JOIN {{product_means}} m ON f.product_id IS NOT DISTINCT FROM m.product_id
