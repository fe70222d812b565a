-- Each provider's lines by how long after sending they were received.
SELECT
    provider,
    count(*) AS line_count,
    count(*) FILTER (sent_at IS NULL) AS undated,
    count(*) FILTER (received_at < sent_at) AS clock_ahead,
    count(*) FILTER (received_at >= sent_at AND received_at <= sent_at + INTERVAL 1 HOUR) AS within_hour,
    count(*) FILTER (received_at > sent_at + INTERVAL 1 HOUR AND received_at <= sent_at + INTERVAL 1 DAY) AS within_day,
    count(*) FILTER (received_at > sent_at + INTERVAL 1 DAY AND received_at <= sent_at + INTERVAL 7 DAY) AS within_week,
    count(*) FILTER (received_at > sent_at + INTERVAL 7 DAY) AS later
FROM feed_lines
GROUP BY provider
