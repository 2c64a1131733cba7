SELECT supplier_id, year(order_date)::INT AS sales_year, month(order_date)::INT AS sales_month,
       count(*) AS line_count, sum(sale)::DECIMAL(20, 2) AS monthly_sales
FROM {{loaded_rows}}
WHERE supplier_id IS NOT NULL
GROUP BY ALL
