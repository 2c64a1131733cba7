WITH months AS (
    SELECT supplier_id, date_trunc('month', order_date)::DATE AS month_start,
           coalesce(sum(sale), 0)::DECIMAL(20, 2) AS monthly_sales
    FROM {{dated_sales}} JOIN supplier_dimension USING (supplier_id)
    GROUP BY ALL
)
SELECT now.*, m.monthly_sales AS prior_month_sales, y.monthly_sales AS prior_year_sales,
       CASE WHEN m.monthly_sales > 0 THEN (now.monthly_sales - m.monthly_sales) / m.monthly_sales END AS month_growth,
       CASE WHEN y.monthly_sales > 0 THEN (now.monthly_sales - y.monthly_sales) / y.monthly_sales END AS year_growth
FROM months now
LEFT JOIN months m ON m.supplier_id = now.supplier_id AND m.month_start = now.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.supplier_id = now.supplier_id AND y.month_start = now.month_start - INTERVAL 1 YEAR
