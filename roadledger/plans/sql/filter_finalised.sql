SELECT * FROM road_occurrences WHERE cod_status = 'F'
