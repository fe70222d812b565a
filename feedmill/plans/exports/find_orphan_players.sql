-- Player rows without a club row in their run.
SELECT
    row_id,
    run_id,
    club_id,
    player_id,
    CASE
        WHEN coalesce(club_id, '') = '' THEN 'missing_id'
        WHEN club_id IN (SELECT club_id FROM legacy_clubs) THEN 'other_run'
        ELSE 'unknown_club'
    END AS finding
FROM legacy_players AS player
WHERE NOT EXISTS (
    SELECT 1
    FROM legacy_clubs AS club
    WHERE club.run_id = player.run_id AND club.club_id = player.club_id AND club.club_id <> ''
)
