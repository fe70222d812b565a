WITH listed AS (
    SELECT DISTINCT player.player_id AS id
    FROM (SELECT unnest(players) AS player FROM club_records)
    WHERE player.age BETWEEN 1 AND 17 AND player.player_id <> ''
),
all_listed AS (SELECT coalesce(list(id), []) AS ids FROM listed)
SELECT 'legacy_players' AS table_name, row_id AS row_key, NULL::VARCHAR AS player_ids
FROM legacy_players ANTI JOIN listed ON player_id = id
UNION ALL
SELECT 'club_records', record_id, coalesce(array_to_string([id FOR id IN squad IF NOT list_contains(ids, id)], '|'), '')
FROM (SELECT record_id, [coalesce(player.player_id, '') FOR player IN players] AS squad FROM club_records), all_listed
UNION ALL
SELECT 'dead_letter_log', entry_id, NULL
FROM dead_letter_log, all_listed
WHERE NOT list_has_any(regexp_extract_all(coalesce(entry_text, ''), '[^ "''{}\[\],\\\n\r]+'), ids)
