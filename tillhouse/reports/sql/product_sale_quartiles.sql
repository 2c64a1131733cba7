WITH sorted AS (
    SELECT product_id, count(*) AS n, list(sale ORDER BY sale) AS sales
    FROM sales_fact
    WHERE product_id IS NOT NULL AND sale IS NOT NULL
    GROUP BY product_id
), quartiles AS (
    SELECT product_id, n AS line_count, sales[(n + 3) // 4] AS lower_quartile,
           sales[(n + 1) // 2] AS median_sale, sales[(3 * n + 3) // 4] AS upper_quartile
    FROM sorted
)
SELECT q.*,
       count(*) FILTER (sale < lower_quartile - 1.5 * (upper_quartile - lower_quartile)) AS low_outliers,
       count(*) FILTER (sale > upper_quartile + 1.5 * (upper_quartile - lower_quartile)) AS high_outliers
FROM quartiles q JOIN sales_fact USING (product_id)
GROUP BY ALL
