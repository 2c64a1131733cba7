SELECT row_number() OVER (ORDER BY total_sales DESC, unique_products_purchased DESC, customer_id)::INT AS sales_rank, *
FROM (
    SELECT customer_id, count(DISTINCT product_id) AS unique_products_purchased,
           sum(sale)::DECIMAL(20, 2) AS total_sales
    FROM {{loaded_rows}}
    WHERE customer_id IS NOT NULL AND year(order_date) = 2019
    GROUP BY customer_id
)
QUALIFY sales_rank <= 5
