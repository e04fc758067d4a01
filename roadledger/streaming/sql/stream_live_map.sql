SELECT cod_concessionaria, num_ocorrencia, data_ocorrencia, highway, incident.km,
       if(has_point, latitude, lat) AS latitude, if(has_point, longitude, lon) AS longitude,
       if(has_point, 'reported', 'post') AS point_source,
       (SELECT min(reg_adm_sp)
        FROM {normalise_segments} segment
        WHERE segment.highway = incident.highway
          AND incident.km BETWEEN km_inicial AND km_final) AS regiao_administrativa
FROM {incidents} incident
LEFT JOIN {posts} post ON rodovia = highway AND post.km = num_km
WHERE has_point OR lat IS NOT NULL
