-- The ten best scorers of each championship in scope and state.
WITH entries AS (
    SELECT *, unnest(players) AS player, (generate_subscripts(players, 1) - 1)::INTEGER AS player_index
    FROM club_records
), newest AS (
    SELECT
        replace(upper(regexp_replace(championship,
            '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')), 'É', 'E') AS league,
        coalesce(state_code, '') AS state_code,
        club_id,
        player.*
    FROM entries
    WHERE player.player_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY player.player_id ORDER BY coalesce(sent_at, received_at) DESC, record_id DESC, player_index DESC
    ) = 1
)
SELECT
    league,
    state_code,
    row_number() OVER (PARTITION BY league, state_code ORDER BY goals DESC, player_id)::INTEGER AS place,
    player_id, player_name, club_id, goals
FROM newest
WHERE goals IS NOT NULL AND league IN ('SERIE A', 'SERIE B')
QUALIFY place <= 10
