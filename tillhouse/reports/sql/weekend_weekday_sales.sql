WITH totals AS (
    SELECT product_id, count(*) FILTER (isodow(order_date) >= 6) AS weekend_lines,
           count(*) FILTER (isodow(order_date) < 6) AS weekday_lines,
           coalesce(sum(sale) FILTER (isodow(order_date) >= 6), 0)::DECIMAL(20, 2) AS weekend_sales,
           coalesce(sum(sale) FILTER (isodow(order_date) < 6), 0)::DECIMAL(20, 2) AS weekday_sales
    FROM {{dated_sales}}
    WHERE product_id IS NOT NULL
    GROUP BY product_id
), days AS (
    SELECT nullif(count(DISTINCT order_date) FILTER (isodow(order_date) >= 6), 0) AS weekend_days,
           nullif(count(DISTINCT order_date) FILTER (isodow(order_date) < 6), 0) AS weekdays
    FROM date_dimension
)
SELECT *, (weekend_sales / (SELECT weekend_days FROM days))
          / (nullif(weekday_sales, 0) / (SELECT weekdays FROM days)) AS weekend_ratio
FROM totals
