WITH judged AS (
    SELECT line_id, CASE WHEN len([
               x FOR x IN [f[1], f[4], f[6]]
               IF x IS NOT NULL AND NOT (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)
           ]) = 0 THEN f END AS v
    FROM {{export_fields}}
    WHERE source_name = 'master' AND line_text <> '' AND NOT starts_with(line_text, 'productID,')
)
SELECT line_id, CASE WHEN v IS NULL THEN 'malformed' ELSE 'ok' END AS status,
       v[1]::BIGINT AS product_id, v[2] AS product_name, v[3] AS product_price,
       v[4]::BIGINT AS supplier_id, v[5] AS supplier_name, v[6]::BIGINT AS store_id, v[7] AS store_name
FROM judged
