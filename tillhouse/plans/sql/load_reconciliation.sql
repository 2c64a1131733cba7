SELECT date_trunc('month', order_date)::DATE AS order_month, outcome, count(*) AS row_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(sale) FILTER (outcome = 'loaded'), 0)::DECIMAL(20, 2) AS loaded_sales,
       count(*) FILTER (outcome = 'loaded' AND product_price = 0) AS zero_price_rows
FROM (
    SELECT *, coalesce(quantity, 0) * product_price::DECIMAL(20, 2) AS sale,
           CASE WHEN product_id IS NULL THEN 'no_product'
                WHEN order_date IS NULL THEN 'bad_date'
                WHEN product_price IS NULL THEN 'pending'
                WHEN abs(sale) >= 100000000 THEN 'overflow'
                ELSE 'loaded'
           END AS outcome
    FROM {{dated_transactions}} LEFT JOIN {{product_catalogue}} USING (product_id)
)
GROUP BY ALL
