SELECT product_id, store_id, m.product_price AS price_text,
       coalesce(price, 0)::DECIMAL(10, 2) AS product_price, price IS NOT NULL AS price_valid
FROM master_data m LEFT JOIN {{parsed_prices}} p ON p.price_text = m.product_price
