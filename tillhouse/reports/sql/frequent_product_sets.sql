WITH RECURSIVE items AS {{order_products}}, held(order_id, ids) AS (
    SELECT order_id, [product_id] FROM items
    UNION ALL
    SELECT order_id, list_append(ids, product_id)
    FROM held JOIN items USING (order_id)
    WHERE product_id > ids[-1] AND len(ids) < 4
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= 10
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS order_count
FROM held
WHERE len(ids) > 1
GROUP BY ids
