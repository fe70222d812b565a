-- The first record in scope of each club that no earlier run has stored.
SELECT club_id, record_id, received_at AS first_received_at, provider, club_name
FROM club_records ANTI JOIN legacy_clubs USING (club_id)
WHERE club_id <> '' AND replace(upper(regexp_replace(championship,
    '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')), 'É', 'E') IN ('SERIE A', 'SERIE B')
QUALIFY row_number() OVER (PARTITION BY club_id ORDER BY received_at, record_id) = 1
