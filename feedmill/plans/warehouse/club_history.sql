-- The versions of each club, with the period in which each held.
WITH timeline AS (
    SELECT
        club_id,
        coalesce(sent_at, received_at) AS as_of,
        club_name,
        replace(upper(regexp_replace(championship,
            '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')), 'É', 'E') AS championship,
        stadium,
        president
    FROM club_records
    WHERE club_id <> ''
    QUALIFY row_number() OVER (PARTITION BY club_id, as_of ORDER BY record_id DESC) = 1
), starts AS (
    SELECT *, [club_name, championship, stadium, president] AS tracked
    FROM timeline
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY club_id ORDER BY as_of)
)
SELECT
    club_id,
    row_number() OVER in_time AS version_number,
    as_of AS valid_from,
    lead(as_of) OVER in_time AS valid_to,
    club_name, championship, stadium, president
FROM starts
WINDOW in_time AS (PARTITION BY club_id ORDER BY as_of)
