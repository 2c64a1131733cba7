WITH marked AS (
    SELECT *, ordered_at > lag(ordered_at) OVER (PARTITION BY customer_id ORDER BY ordered_at)
                           + INTERVAL 30 MINUTE AS after_pause
    FROM {{stream_deduplicate_feed}}
    WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY ordered_at) AS visit
    FROM marked
)
SELECT customer_id, min(ordered_at) AS session_start, max(ordered_at) AS session_end, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units
FROM numbered
GROUP BY customer_id, visit
