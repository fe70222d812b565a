-- The club cells and squad size of each typed record in scope.
SELECT
    record_id,
    coalesce(club_id, '') AS club_id,
    coalesce(club_name, '') AS club_name,
    coalesce(championship, '') AS championship,
    coalesce(CASE WHEN founding_date NOT LIKE '%0000%' THEN strftime(try_strptime(regexp_extract(
        regexp_replace(founding_date, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
        '^(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d{4}/\d\d?/\d\d?)$'),
        ['%Y-%m-%d', '%d/%m/%Y', '%Y/%m/%d']), '%Y-%m-%d') END, '') AS founding_date,
    coalesce(city, '') AS city,
    coalesce(state_code, '') AS state_code,
    coalesce(country, '') AS country,
    coalesce(stadium, '') AS stadium,
    coalesce(president, '') AS president,
    coalesce(nickname, '') AS nickname,
    coalesce(list_aggregate(colors, 'string_agg', '|'), '') AS colors,
    coalesce(list_count(players), 0) AS player_rows
FROM club_records
WHERE replace(upper(regexp_replace(championship,
    '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')), 'É', 'E') IN ('SERIE A', 'SERIE B')
