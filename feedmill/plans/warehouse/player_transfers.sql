-- Each player's moves between clubs.
WITH sightings AS (
    SELECT player.player_id, club_id, coalesce(sent_at, received_at) AS as_of
    FROM (SELECT *, unnest(players) AS player FROM club_records)
    WHERE club_id <> '' AND player.player_id <> ''
    QUALIFY row_number() OVER (PARTITION BY player.player_id, as_of ORDER BY record_id DESC) = 1
), steps AS (
    SELECT *, lag(club_id) OVER in_time AS from_club_id, lag(as_of) OVER in_time AS last_seen_at
    FROM sightings
    WINDOW in_time AS (PARTITION BY player_id ORDER BY as_of)
)
SELECT
    player_id,
    row_number() OVER (PARTITION BY player_id ORDER BY as_of) AS move_number,
    from_club_id,
    club_id AS to_club_id,
    last_seen_at,
    as_of AS first_seen_at
FROM steps
WHERE club_id <> from_club_id
