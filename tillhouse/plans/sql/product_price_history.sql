WITH versions AS (
    SELECT product_id, product_price, received_at FROM {{priced_updates}}
    QUALIFY update_id = max(update_id) OVER (PARTITION BY product_id, received_at)
    UNION ALL
    SELECT product_id, product_price, NULL FROM {{product_catalogue}}
), changes AS (
    SELECT * FROM versions
    QUALIFY product_price IS DISTINCT FROM
        lag(product_price) OVER (PARTITION BY product_id ORDER BY received_at NULLS FIRST)
)
SELECT product_id, (row_number() OVER history)::INT AS version_no, product_price,
       received_at AS valid_from, lead(received_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY product_id ORDER BY received_at NULLS FIRST)
