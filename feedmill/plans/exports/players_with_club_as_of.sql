-- Each player row with the last club row loaded up to its own time.
WITH clubs AS (
    SELECT *
    FROM legacy_clubs
    WHERE club_id <> ''
    QUALIFY row_number() OVER (PARTITION BY club_id, loaded_at ORDER BY row_id DESC) = 1
)
SELECT player.row_id, player.club_id, player_id, clubs.row_id AS club_row_id, club_name, championship, state_code
FROM legacy_players AS player
ASOF LEFT JOIN clubs ON player.club_id = clubs.club_id AND player.loaded_at >= clubs.loaded_at
