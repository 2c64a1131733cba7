SELECT store_id, date_trunc('hour', ordered_at) AS hour_start, count(*) AS line_count,
       count(*) FILTER (received_at > ordered_at + INTERVAL 1 HOUR) AS late_lines,
       sum(sale)::DECIMAL(30, 2) AS total_sales
FROM {{valued_messages}}
WHERE ordered_at IS NOT NULL
GROUP BY ALL
