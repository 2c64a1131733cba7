WITH sales AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM {{dated_sales}} JOIN customer_dimension USING (customer_id)
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       coalesce(sum(sale), 0)::DECIMAL(20, 2) AS total_sales, active_customers / cohort_size AS retention
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
