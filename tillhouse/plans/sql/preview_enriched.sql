SELECT row_number() OVER (
           ORDER BY order_date, order_id, product_id, customer_id, quantity, customer_name, gender
       )::INT AS row_no,
       order_date, order_id, product_id, customer_id, quantity, customer_name, gender, product_price, sale
FROM {{enrich_transactions}}
QUALIFY row_no <= 50
