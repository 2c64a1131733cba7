SELECT * FROM {{enrich_transactions}}
