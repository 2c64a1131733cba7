WITH months AS (
    SELECT product_id, year(order_date) * 12 + month(order_date) AS x, coalesce(sum(sale), 0)::DOUBLE AS y
    FROM {{dated_sales}}
    WHERE product_id IS NOT NULL
    GROUP BY ALL
), span AS (
    SELECT product_id, unnest((SELECT generate_series(min(x), max(x)) FROM months)) AS x
    FROM (SELECT DISTINCT product_id FROM months)
)
SELECT product_id, count(y)::INT AS active_months, avg(coalesce(y, 0)) AS mean_monthly_sales,
       CASE WHEN count(*) > 1 THEN regr_slope(coalesce(y, 0), x) END AS slope
FROM span LEFT JOIN months USING (product_id, x)
GROUP BY product_id
