WITH messages AS (
    SELECT message_id, received_at, epoch_us(received_at) - epoch_us(ordered_at) AS delay, count(*) AS copies,
           count(*) OVER (PARTITION BY date_trunc('minute', received_at)) AS in_minute
    FROM transaction_feed
    GROUP BY message_id, received_at, ordered_at
)
SELECT date_trunc('hour', received_at) AS hour_start, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
       max(in_minute) AS peak_per_minute, count(*) FILTER (delay > 3600000000) AS late_messages,
       max(delay) AS max_delay_micros
FROM messages
GROUP BY ALL
