SELECT store_id, product_id, sum(lines)::BIGINT AS streamed_lines,
       coalesce(sum(sale), 0)::DECIMAL(20, 2) AS store_total
FROM (
    SELECT store_id, product_id, 1 AS lines, sale FROM {{loaded_rows}} WHERE store_id IS NOT NULL
    UNION ALL
    SELECT store_id, product_id, 0, store_total FROM {{store_analysis_view}}
)
GROUP BY ALL
