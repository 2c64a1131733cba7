SELECT product_id, drift, stored_name, master_name, stored_price, master_price
FROM (
    SELECT product_id, d.product_name AS stored_name, left(m.product_name, 255) AS master_name,
           d.product_price AS stored_price, m.product_price AS master_price,
           CASE WHEN d.product_id IS NULL THEN 'new'
                WHEN m.product_id IS NULL THEN 'retired'
                WHEN stored_name IS DISTINCT FROM master_name AND stored_price IS DISTINCT FROM master_price THEN 'both'
                WHEN stored_name IS DISTINCT FROM master_name THEN 'name'
                WHEN stored_price IS DISTINCT FROM master_price THEN 'price'
           END AS drift
    FROM product_dimension d FULL JOIN {{product_catalogue}} m USING (product_id)
)
WHERE drift IS NOT NULL
