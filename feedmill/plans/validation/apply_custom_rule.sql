-- The first failure of each record under the championship rules and the debut rule.
WITH prepared AS (
    SELECT
        *,
        CASE WHEN founding_date NOT LIKE '%0000%' THEN strftime(try_strptime(regexp_extract(
            regexp_replace(founding_date, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
            '^(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d{4}/\d\d?/\d\d?)$'),
            ['%Y-%m-%d', '%d/%m/%Y', '%Y/%m/%d']), '%Y-%m-%d') END AS founded,
        list_transform(players, lambda player:
            CASE WHEN player.debut_date NOT LIKE '%0000%' THEN strftime(try_strptime(regexp_extract(
                regexp_replace(player.debut_date, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
                '^(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d{4}/\d\d?/\d\d?)$'),
                ['%Y-%m-%d', '%d/%m/%Y', '%Y/%m/%d']), '%Y-%m-%d') END) AS debuts
    FROM club_records
), judged AS (
    SELECT
        *,
        CASE
            WHEN coalesce(championship, '') = '' THEN 'CHAMPIONSHIP_INVALID'
            WHEN NOT replace(upper(regexp_replace(championship,
                '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')), 'É', 'E') IN ('SERIE A', 'SERIE B')
                THEN 'CHAMPIONSHIP_OUT_OF_SCOPE'
            WHEN len(list_filter(debuts, lambda debut: debut < founded)) > 0 THEN 'DEBUT_BEFORE_FOUNDING'
        END AS reason
    FROM prepared
)
SELECT record_id, club_id, reason, if(reason IS NULL, coalesce(list_count(players), 0), 0) AS kept_players
FROM judged
