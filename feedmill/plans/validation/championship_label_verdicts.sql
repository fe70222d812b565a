-- Every spelling of the championship with its verdict.
SELECT
    championship,
    replace(upper(regexp_replace(championship,
        '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')), 'É', 'E') AS normalized,
    CASE
        WHEN coalesce(championship, '') = '' THEN 'CHAMPIONSHIP_INVALID'
        WHEN normalized IN ('SERIE A', 'SERIE B') THEN 'ACCEPTED'
        ELSE 'CHAMPIONSHIP_OUT_OF_SCOPE'
    END AS verdict,
    count(*) AS record_count
FROM club_records
GROUP BY championship
