-- Club ids that are empty or repeated within a run.
WITH cells AS (
    SELECT
        run_id,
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
        coalesce(colors, '') AS colors
    FROM legacy_clubs
)
SELECT
    run_id,
    club_id,
    count(*) AS row_count,
    count(DISTINCT cells) AS variant_count,
    concat_ws(',',
        if(count(DISTINCT club_name) > 1, 'club_name', NULL),
        if(count(DISTINCT championship) > 1, 'championship', NULL),
        if(count(DISTINCT founding_date) > 1, 'founding_date', NULL),
        if(count(DISTINCT city) > 1, 'city', NULL),
        if(count(DISTINCT state_code) > 1, 'state_code', NULL),
        if(count(DISTINCT country) > 1, 'country', NULL),
        if(count(DISTINCT stadium) > 1, 'stadium', NULL),
        if(count(DISTINCT president) > 1, 'president', NULL),
        if(count(DISTINCT nickname) > 1, 'nickname', NULL),
        if(count(DISTINCT colors) > 1, 'colors', NULL)
    ) AS differing_columns,
    CASE WHEN club_id = '' THEN 'missing_id' WHEN variant_count = 1 THEN 'repeated' ELSE 'conflict' END AS finding
FROM cells
GROUP BY run_id, club_id
HAVING count(*) > 1 OR club_id = ''
