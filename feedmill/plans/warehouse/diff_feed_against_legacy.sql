-- The clubs and cells in which the typed records differ from the stored clubs.
WITH stored AS (
    SELECT
        coalesce(club_id, '') AS club_id,
        coalesce(club_name, '') AS club_name,
        coalesce(championship, '') AS championship,
        coalesce(founding_date, '') AS founding_date,
        coalesce(city, '') AS city,
        coalesce(state_code, '') AS state_code,
        coalesce(country, '') AS country,
        coalesce(stadium, '') AS stadium,
        coalesce(president, '') AS president,
        coalesce(nickname, '') AS nickname,
        coalesce(colors, '') AS colors,
        loaded_at AS as_of
    FROM legacy_clubs
    WHERE club_id <> ''
    QUALIFY row_number() OVER (PARTITION BY club_id ORDER BY loaded_at DESC, row_id DESC) = 1
), incoming AS (
    SELECT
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
        coalesce(sent_at, received_at) AS as_of
    FROM club_records
    WHERE club_id <> '' AND replace(upper(regexp_replace(championship,
        '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')), 'É', 'E') IN ('SERIE A', 'SERIE B')
    QUALIFY row_number() OVER (PARTITION BY club_id ORDER BY coalesce(sent_at, received_at) DESC, record_id DESC) = 1
), old_cells AS (
    UNPIVOT stored ON COLUMNS(* EXCLUDE (club_id, as_of)) INTO NAME column_name VALUE old_value
), new_cells AS (
    UNPIVOT incoming ON COLUMNS(* EXCLUDE (club_id, as_of)) INTO NAME column_name VALUE new_value
)
SELECT club_id, column_name, 'changed' AS change_kind, old_value, new_value
FROM old_cells JOIN new_cells USING (club_id, column_name)
WHERE old_value <> new_value
UNION ALL
SELECT club_id, '', 'added', NULL, NULL FROM incoming ANTI JOIN stored USING (club_id)
UNION ALL
SELECT club_id, '', 'removed', NULL, NULL FROM stored ANTI JOIN incoming USING (club_id)
