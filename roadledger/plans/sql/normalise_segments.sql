SELECT * REPLACE (
           @nan_to_null(km_inicial) AS km_inicial,
           @nan_to_null(km_final) AS km_final,
           @nan_to_null(extensao) AS extensao
       ),
       replace(rodovia, ' ', '') AS highway
FROM road_segments
