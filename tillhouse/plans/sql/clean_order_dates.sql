SELECT order_id, product_id, date_text, order_date, year(order_date)::INT AS sales_year,
       quarter(order_date)::INT AS sales_quarter, month(order_date)::INT AS sales_month,
       (dayofweek(order_date) + 1)::INT AS weekday_number
FROM {{dated_transactions}}
