-- The players that break a rule, with the first reason.
WITH entries AS (
    SELECT *, unnest(players) AS player, (generate_subscripts(players, 1) - 1)::INTEGER AS player_index
    FROM (SELECT DISTINCT ON (record_id) * FROM club_records)
), judged AS (
    SELECT
        record_id,
        player_index,
        club_id,
        player.player_id,
        CASE
            WHEN coalesce(player.player_id, '') = '' THEN 'PLAYER_ID_MISSING'
            WHEN list_contains([earlier.player_id FOR earlier IN players[:player_index]], player.player_id)
                THEN 'PLAYER_ID_REPEATED'
            WHEN player.age NOT BETWEEN 16 AND 40 THEN 'AGE_OUT_OF_RANGE'
            WHEN list_contains([earlier.shirt_number FOR earlier IN players[:player_index]], player.shirt_number)
                THEN 'SHIRT_REPEATED'
        END AS reason
    FROM entries
    WHERE player IS NOT NULL
)
SELECT * FROM judged WHERE reason IS NOT NULL
