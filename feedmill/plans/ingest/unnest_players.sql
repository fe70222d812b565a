-- Every non-null player with its club and list position.
WITH entries AS (
    SELECT *, unnest(players) AS player, (generate_subscripts(players, 1) - 1)::INTEGER AS player_index
    FROM club_records
)
SELECT record_id, player_index, coalesce(club_id, '') AS club_id, player.*
FROM entries
WHERE player IS NOT NULL
