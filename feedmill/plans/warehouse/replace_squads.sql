-- The stored players after replacing the squad of each resent club.
WITH resent AS (
    SELECT club_id, players
    FROM club_records
    WHERE club_id <> '' AND replace(upper(regexp_replace(championship,
        '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')), 'É', 'E') IN ('SERIE A', 'SERIE B')
    QUALIFY row_number() OVER (PARTITION BY club_id ORDER BY coalesce(sent_at, received_at) DESC, record_id DESC) = 1
)
SELECT
    coalesce(club_id, '') AS club_id,
    coalesce(player_id, '') AS player_id,
    coalesce(player_name, '') AS player_name,
    coalesce(age, '') AS age,
    coalesce(goals, '') AS goals,
    coalesce(debut_date, '') AS debut_date,
    coalesce(player_position, '') AS player_position,
    coalesce(shirt_number, '') AS shirt_number,
    'legacy' AS origin
FROM legacy_players ANTI JOIN resent USING (club_id)
UNION ALL
SELECT
    club_id,
    coalesce(player.player_id, ''),
    coalesce(player.player_name, ''),
    coalesce(player.age::VARCHAR, ''),
    coalesce(player.goals::VARCHAR, ''),
    coalesce(CASE WHEN player.debut_date NOT LIKE '%0000%' THEN strftime(try_strptime(regexp_extract(
        regexp_replace(player.debut_date, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
        '^(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d{4}/\d\d?/\d\d?)$'),
        ['%Y-%m-%d', '%d/%m/%Y', '%Y/%m/%d']), '%Y-%m-%d') END, ''),
    coalesce(player.player_position, ''),
    coalesce(player.shirt_number::VARCHAR, ''),
    'feed'
FROM (SELECT club_id, unnest(players) AS player FROM resent)
WHERE player IS NOT NULL
