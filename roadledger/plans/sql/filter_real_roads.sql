SELECT * FROM road_occurrences WHERE nome_reduzido_rodovia NOT IN ('SP000', 'FORA')
