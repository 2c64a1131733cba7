SELECT supplier_id, supplier_name, year(order_date)::INT AS sales_year, month(order_date)::INT AS sales_month,
       sum(sale)::DECIMAL(20, 2) AS monthly_sales
FROM sales_fact JOIN date_dimension USING (date_id) JOIN supplier_dimension USING (supplier_id)
GROUP BY ALL
