SELECT supplier_id, sales_year, sales_month, coalesce(line_count, 0) AS added_rows,
       coalesce(added.monthly_sales, 0)::DECIMAL(20, 2) AS added_sales,
       (coalesce(earlier.monthly_sales, 0) + added_sales)::DECIMAL(20, 2) AS monthly_sales
FROM {{supplier_performance_view}} earlier
FULL JOIN {{stream_supplier_performance}} added USING (supplier_id, sales_year, sales_month)
