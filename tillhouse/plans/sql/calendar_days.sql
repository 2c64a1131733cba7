-- What generate_calendar returns, apart from the ids.
SELECT strftime(d, '%Y-%m-%d') AS dates, year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day,
       upper(dayname(d)) AS day_of_week, day(d)::INT AS day_of_month, dayofyear(d)::INT AS day_of_year
FROM generate_series(DATE '2019-01-01', DATE '2019-12-31', INTERVAL 1 DAY) days(d)
