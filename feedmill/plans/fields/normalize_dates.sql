-- Every founding and debut date, as sent and as ISO text.
WITH entries AS (
    SELECT *, unnest(players) AS player, (generate_subscripts(players, 1) - 1)::INTEGER AS player_index
    FROM club_records
), dates AS (
    SELECT record_id, NULL::INTEGER AS player_index, founding_date AS raw_date FROM club_records
    UNION ALL
    SELECT record_id, player_index, player.debut_date FROM entries WHERE player IS NOT NULL
)
SELECT
    *,
    coalesce(CASE WHEN raw_date NOT LIKE '%0000%' THEN strftime(try_strptime(regexp_extract(
        regexp_replace(raw_date, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
        '^(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d{4}/\d\d?/\d\d?)$'),
        ['%Y-%m-%d', '%d/%m/%Y', '%Y/%m/%d']), '%Y-%m-%d') END, '') AS iso_date
FROM dates
