-- The enriched transactions that become facts.
SELECT * FROM {{enrich_transactions}}
WHERE order_date IS NOT NULL AND abs(sale) < 100000000
