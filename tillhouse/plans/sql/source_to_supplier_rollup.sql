SELECT supplier_id, s.supplier_name, year(order_date)::INT AS sales_year,
       quarter(order_date)::INT AS sales_quarter, month(order_date)::INT AS sales_month,
       sum(sale)::DECIMAL(20, 2) AS total_sales
FROM {{loaded_rows}} JOIN {{loaded_suppliers}} s USING (supplier_id)
GROUP BY ROLLUP (supplier_id, s.supplier_name, sales_year, sales_quarter, sales_month)
HAVING count(*) > 0
