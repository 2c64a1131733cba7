-- Each message of a product in master data once, with its sale.
SELECT *, (coalesce(quantity, 0) * product_price::DECIMAL(20, 2))::DECIMAL(20, 2) AS sale
FROM {{stream_deduplicate_feed}} JOIN {{product_catalogue}} USING (product_id)
