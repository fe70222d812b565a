-- A summary of the nested record of each run and club.
WITH clubs AS (
    SELECT *
    FROM legacy_clubs
    WHERE club_id <> ''
    QUALIFY row_number() OVER (PARTITION BY run_id, club_id ORDER BY row_id DESC) = 1
), squads AS (
    SELECT run_id, club_id, count(*) AS size, string_agg(coalesce(player_id, ''), '|' ORDER BY row_id) AS ids
    FROM legacy_players
    GROUP BY run_id, club_id
)
SELECT
    run_id,
    club_id,
    nullif(club_name, '') AS club_name,
    if(colors <> '', len(string_split(colors, '|')), 0)::INTEGER AS color_count,
    coalesce(size, 0)::INTEGER AS player_count,
    coalesce(ids, '') AS player_ids
FROM clubs LEFT JOIN squads USING (run_id, club_id)
