SELECT cod_concessionaria, num_ocorrencia, highway, num_km, latitude, longitude, distance_km,
       CASE WHEN 0 IN (latitude, longitude) THEN 'zero'
            WHEN if_swapped <= 3 THEN 'swapped'
            WHEN if_negated <= 3 THEN 'sign'
            ELSE 'far' END AS diagnosis
FROM {distances_to_post}
WHERE distance_km > 3
