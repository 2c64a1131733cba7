SELECT * EXCLUDE (update_id, received_at), update_id,
       CASE WHEN product_id IN (SELECT product_id FROM master_data) THEN 'updated' ELSE 'inserted' END AS merge_action
FROM master_updates
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY received_at DESC, update_id DESC) = 1
UNION ALL
SELECT * EXCLUDE (match_rank), NULL, 'kept'
FROM {{ranked_master_rows}} ANTI JOIN master_updates USING (product_id)
WHERE match_rank = 1
