WITH judged AS (
    SELECT line_id, CASE WHEN len([
               x FOR x IN [f[1], f[3], f[4], f[7]]
               IF x IS NOT NULL AND NOT (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)
           ]) = 0 AND (f[7] IS NULL OR TRY_CAST(f[7] AS INT) IS NOT NULL) THEN f END AS v
    FROM {{export_fields}}
    WHERE source_name = 'transactions' AND line_text <> '' AND NOT starts_with(line_text, 'Order ID,')
)
SELECT line_id, CASE WHEN v IS NULL THEN 'malformed' ELSE 'ok' END AS status,
       v[1]::BIGINT AS order_id, v[2] AS order_date, v[3]::BIGINT AS product_id,
       v[4]::BIGINT AS customer_id, v[5] AS customer_name, v[6] AS gender, v[7]::INT AS quantity
FROM judged
