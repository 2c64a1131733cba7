-- Each update of a product once, with its price as money.
SELECT DISTINCT update_id, received_at, product_id, store_id, supplier_id,
       coalesce(price, 0)::DECIMAL(10, 2) AS product_price, price IS NOT NULL AS price_valid
FROM master_updates
LEFT JOIN {{parsed_prices}} ON price_text = product_price
WHERE product_id IS NOT NULL
