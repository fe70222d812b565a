-- The distinct records of each day of sending.
SELECT
    coalesce(sent_at, received_at)::DATE AS record_day,
    count(*) AS record_count,
    count(*) FILTER (received_at >= TIMESTAMP '2025-03-01') AS second_load_records,
    sum(coalesce(list_count(players), 0))::BIGINT AS player_count
FROM (SELECT DISTINCT ON (record_id) * FROM club_records)
GROUP BY record_day
