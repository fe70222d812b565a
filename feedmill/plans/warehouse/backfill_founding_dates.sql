-- Each stored club row's founding date after filling the empty ones.
WITH known AS (
    SELECT
        club_id,
        record_id,
        CASE WHEN founding_date NOT LIKE '%0000%' THEN strftime(try_strptime(regexp_extract(
            regexp_replace(founding_date, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
            '^(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d{4}/\d\d?/\d\d?)$'),
            ['%Y-%m-%d', '%d/%m/%Y', '%Y/%m/%d']), '%Y-%m-%d') END AS founded
    FROM club_records
    WHERE club_id <> '' AND founded IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY club_id ORDER BY coalesce(sent_at, received_at) DESC, record_id DESC) = 1
)
SELECT
    row_id,
    club_id,
    coalesce(nullif(club.founding_date, ''), founded, '') AS founding_date,
    CASE WHEN club.founding_date <> '' THEN 'kept' WHEN founded IS NOT NULL THEN 'filled' ELSE 'unknown' END AS outcome,
    if(outcome = 'filled', record_id, NULL) AS source_record_id
FROM legacy_clubs AS club LEFT JOIN known USING (club_id)
