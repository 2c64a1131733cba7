-- What extend_calendar returns, apart from the ids that it chooses.
SELECT d::DATE AS order_date, year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day_of_month,
       dayofyear(d)::INT AS day_of_year, upper(dayname(d)) AS day_of_week
FROM (
    SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY)) AS d
    FROM (SELECT DISTINCT year(order_date) AS y FROM {{dated_transactions}})
) needed
ANTI JOIN date_dimension stored ON stored.order_date = d
