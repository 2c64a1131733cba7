SELECT message_id, product_id, received_at, sale, avg_sale
FROM {{valued_messages}} JOIN {{product_means}} USING (product_id)
WHERE 2 * sale * n > 3 * summed
