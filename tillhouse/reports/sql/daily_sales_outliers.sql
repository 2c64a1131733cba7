SELECT product_id, order_date, line_count, daily_sales,
       (sign(summed) * (((abs(summed) * 2000000)::HUGEINT + n) // (2 * n)) * 0.000001)::DECIMAL(24, 6) AS avg_daily_sales
FROM (
    SELECT product_id, order_date, count(*) AS line_count, sum(sale)::DECIMAL(20, 2) AS daily_sales,
           sum(sum(sale)) OVER product AS summed, count(*) OVER product AS n
    FROM {{dated_sales}}
    WHERE product_id IS NOT NULL AND sale IS NOT NULL
    GROUP BY product_id, order_date
    WINDOW product AS (PARTITION BY product_id)
)
WHERE 2 * n * daily_sales > 3 * summed
