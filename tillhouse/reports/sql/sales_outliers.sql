SELECT product_id, product_name, order_date, sale AS daily_sale,
       (sign(summed) * (((abs(summed) * 2000000)::HUGEINT + n) // (2 * n)) * 0.000001)::DECIMAL(14, 6) AS avg_daily_sale
FROM (
    SELECT *, sum(sale) OVER product AS summed, count(sale) OVER product AS n
    FROM sales_fact JOIN date_dimension USING (date_id) JOIN product_dimension USING (product_id)
    WINDOW product AS (PARTITION BY product_id)
)
WHERE 2 * n * sale > 3 * summed
