-- The transactions with their date parsed, and its text in date_text.
SELECT * REPLACE (
           CASE WHEN regexp_full_match(order_date, ' *[1-9][0-9]{3}-[0-9]{2}-[0-9]{2} *')
                THEN try_strptime(trim(order_date), '%Y-%m-%d')
                WHEN regexp_full_match(order_date, ' *[0-9]{2}/[0-9]{2}/[1-9][0-9]{3} *')
                THEN try_strptime(trim(order_date), '%m/%d/%Y')
           END::DATE AS order_date),
       order_date AS date_text
FROM sales_transactions
