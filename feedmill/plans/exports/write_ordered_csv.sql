-- The records of the players CSV in load order, after its header.
SELECT
    0::BIGINT AS record_number,
    'Id do Clube,Id do Jogador,Nome,Idade,Gols,Data de Estreia,Posição,Número da Camisa' AS csv_row
UNION ALL
SELECT
    row_number() OVER (ORDER BY row_id),
    array_to_string([
        if(regexp_matches(cell, '[,"\r\n]'), '"' || replace(cell, '"', '""') || '"', coalesce(cell, ''))
        FOR cell IN [club_id, player_id, player_name, age, goals, debut_date, player_position, shirt_number]
    ], ',')
FROM legacy_players
