WITH messages AS (
    SELECT DISTINCT message_id, received_at, matched_at
    FROM {{stream_late_master_data}} JOIN transaction_feed USING (message_id)
), events(backlog_date, arrival, matching, waited) AS (
    SELECT received_at::DATE, 1, 0, false FROM messages
    UNION ALL
    SELECT matched_at::DATE, 0, 1, matched_at > received_at FROM messages WHERE matched_at IS NOT NULL
)
SELECT backlog_date, sum(arrival)::BIGINT AS arrived, sum(matching)::BIGINT AS matched,
       count(*) FILTER (waited) AS matched_after_wait,
       (sum(sum(arrival - matching)) OVER (ORDER BY backlog_date))::BIGINT AS waiting
FROM events
GROUP BY backlog_date
