-- Each product's master rows in the order that decides which one is used.
SELECT *, row_number() OVER (
           PARTITION BY product_id
           ORDER BY store_id, supplier_id, product_name, product_price, supplier_name, store_name
       )::INT AS match_rank
FROM master_data
WHERE product_id IS NOT NULL
