-- The facts whose date is known.
SELECT * FROM sales_fact JOIN date_dimension USING (date_id) WHERE order_date IS NOT NULL
