-- The newest record of each club.
SELECT
    club_id,
    record_id,
    coalesce(sent_at, received_at) AS as_of,
    provider, club_name, championship, city, stadium, president, titles,
    coalesce(list_count(players), 0)::INTEGER AS player_count,
    count(DISTINCT record_id) OVER (PARTITION BY club_id) AS record_count
FROM club_records
WHERE club_id <> ''
QUALIFY row_number() OVER (PARTITION BY club_id ORDER BY coalesce(sent_at, received_at) DESC, record_id DESC) = 1
