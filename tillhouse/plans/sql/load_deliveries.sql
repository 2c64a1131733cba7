WITH sales_transactions AS (SELECT * FROM transaction_deliveries), judged AS (
    SELECT delivery_no, arrived_at,
           CASE WHEN product_id IS NULL OR order_date IS NULL THEN 'rejected'
                WHEN product_price IS NULL THEN 'pending'
                WHEN abs(coalesce(quantity, 0) * product_price::DECIMAL(24, 2)) >= 100000000 THEN 'rejected'
                ELSE 'loaded'
           END AS outcome
    FROM {{dated_transactions}}
    LEFT JOIN {{product_catalogue}} USING (product_id)
), deliveries AS (
    SELECT delivery_no, max(arrived_at) AS arrived_at, count(*) AS delivered_rows,
           count(*) FILTER (outcome = 'loaded') AS loaded_rows,
           count(*) FILTER (outcome = 'rejected') AS rejected_rows,
           (sum(count(*) FILTER (outcome = 'pending')) OVER (ORDER BY delivery_no))::BIGINT AS waiting_rows
    FROM judged GROUP BY delivery_no
)
SELECT *, delivered_rows * 1e6 / nullif(greatest(
              epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER (ORDER BY delivery_no)), 0), 0) AS arrival_rate
FROM deliveries
