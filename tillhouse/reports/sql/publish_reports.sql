SELECT report_name, row_count, coalesce(summed, 0)::DECIMAL(30, 2) AS control_total
FROM (
    SELECT 'supplier_sales_rollup', count(*), sum(total_sales)
    FROM {{supplier_sales_rollup}} UNION ALL
    SELECT 'supplier_product_rollup', count(*), sum(total_sales)
    FROM {{supplier_product_rollup}} UNION ALL
    SELECT 'top_weekend_products', count(*), sum(weekend_sales_count)::DECIMAL(30, 2)
    FROM {{top_weekend_products}} UNION ALL
    SELECT 'product_quarterly_sales', count(*), sum(total_yearly_sales)
    FROM {{product_quarterly_sales}} UNION ALL
    SELECT 'sales_outliers', count(*), sum(daily_sale)
    FROM {{sales_outliers}} UNION ALL
    SELECT 'store_analysis_view', count(*), sum(store_total)
    FROM {{store_analysis_view}} UNION ALL
    SELECT 'store_product_monthly_sales', count(*), sum(store_product_monthly_sales)
    FROM {{store_product_monthly_sales}} UNION ALL
    SELECT 'supplier_performance_view', count(*), sum(monthly_sales)
    FROM {{supplier_performance_view}} UNION ALL
    SELECT 'top_customers', count(*), sum(total_sales)
    FROM {{top_customers}}
) reports(report_name, row_count, summed)
