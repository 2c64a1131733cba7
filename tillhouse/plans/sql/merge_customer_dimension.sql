SELECT *, false AS is_new FROM customer_dimension
UNION ALL
SELECT *, true FROM {{loaded_customers}} ANTI JOIN customer_dimension USING (customer_id)
