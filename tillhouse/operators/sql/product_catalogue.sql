-- One master row per product, with its price as money.
SELECT product_id, product_name, coalesce(price, 0)::DECIMAL(10, 2) AS product_price,
       supplier_id, supplier_name, store_id, store_name, price IS NOT NULL AS price_valid
FROM {{ranked_master_rows}}
LEFT JOIN {{parsed_prices}} ON price_text = product_price
WHERE match_rank = 1
