-- The newest usable value of each field of each club.
WITH records AS (
    SELECT
        *,
        CASE WHEN founding_date NOT LIKE '%0000%' THEN strftime(try_strptime(regexp_extract(
            regexp_replace(founding_date, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
            '^(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d{4}/\d\d?/\d\d?)$'),
            ['%Y-%m-%d', '%d/%m/%Y', '%Y/%m/%d']), '%Y-%m-%d') END AS founded,
        row_number() OVER (ORDER BY coalesce(sent_at, received_at), record_id) AS recency
    FROM club_records
    WHERE club_id <> ''
)
SELECT
    club_id,
    arg_max(nullif(club_name, ''), recency) AS club_name,
    arg_max(founded, recency) AS founding_date,
    arg_max(nullif(city, ''), recency) AS city,
    arg_max(nullif(state_code, ''), recency) AS state_code,
    arg_max(nullif(stadium, ''), recency) AS stadium,
    arg_max(nullif(president, ''), recency) AS president,
    arg_max(nullif(nickname, ''), recency) AS nickname,
    arg_max(titles, recency) AS titles,
    count(DISTINCT provider) AS provider_count
FROM records
GROUP BY club_id
