-- The facts after the last quarter of 2019 was loaded anew, apart from their transaction ids.
SELECT * FROM {{loaded_facts}}
WHERE order_date NOT BETWEEN '2019-10-01' AND '2019-12-31'
UNION ALL
SELECT * FROM (
    WITH sales_transactions AS (SELECT * FROM sales_transactions_later)
    SELECT * FROM {{loaded_facts}}
)
WHERE order_date BETWEEN '2019-10-01' AND '2019-12-31'
