SELECT customer_id, left(l.customer_name, 255) AS customer_name, left(l.gender, 10) AS gender
FROM {{loaded_rows}} l
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY order_date, order_id, l.customer_name, l.gender) = 1
