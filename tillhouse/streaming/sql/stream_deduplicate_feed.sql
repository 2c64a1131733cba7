SELECT DISTINCT * FROM transaction_feed
