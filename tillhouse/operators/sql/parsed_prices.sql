-- Every price text of the sources with its value; null where it is unreadable.
SELECT price_text,
       CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(TRY_CAST(bare AS DECIMAL(38, 2)) AS DECIMAL(10, 2))
       END AS price
FROM (
    SELECT product_price AS price_text,
           regexp_replace(replace(product_price, '$', ''), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bare
    FROM (SELECT product_price FROM master_data UNION SELECT product_price FROM master_updates)
)
