WITH products AS (
    SELECT product_id, received_at AS known_at, store_id, supplier_id, product_price
    FROM {{first_updates}} ANTI JOIN master_data USING (product_id)
    UNION ALL
    SELECT product_id, NULL, store_id, supplier_id, product_price FROM {{product_catalogue}}
)
SELECT message_id, product_id, CASE WHEN product_price IS NULL THEN 'pending' ELSE 'matched' END AS status,
       CASE WHEN product_price IS NOT NULL THEN greatest(received_at, known_at) END AS matched_at,
       store_id, supplier_id, (coalesce(quantity, 0) * product_price::DECIMAL(20, 2))::DECIMAL(20, 2) AS sale
FROM {{stream_deduplicate_feed}} LEFT JOIN products USING (product_id)
WHERE product_id IS NOT NULL
