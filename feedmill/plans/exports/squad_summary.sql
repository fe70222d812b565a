-- Size, goals and mean age of each club's latest squad.
WITH clubs AS (
    SELECT club_id, run_id, club_name
    FROM legacy_clubs
    WHERE club_id <> ''
    QUALIFY row_number() OVER (PARTITION BY club_id ORDER BY loaded_at DESC, row_id DESC) = 1
), players AS (
    SELECT *
    FROM legacy_players
    WHERE player_id <> ''
    QUALIFY row_number() OVER (PARTITION BY run_id, club_id, player_id ORDER BY row_id DESC) = 1
)
SELECT
    club_id,
    run_id,
    club_name,
    count(player_id) AS player_count,
    sum(if(regexp_full_match(goals, '\d{1,9}'), try_cast(goals AS INTEGER), 0))::BIGINT AS total_goals,
    avg(if(regexp_full_match(age, '\d{1,9}'), try_cast(age AS INTEGER), NULL)) AS mean_age
FROM clubs LEFT JOIN players USING (run_id, club_id)
GROUP BY club_id, run_id, club_name
