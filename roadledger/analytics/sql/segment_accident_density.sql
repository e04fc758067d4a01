SELECT segment.highway, km_inicial, km_final,
       count(DISTINCT (cod_concessionaria, num_ocorrencia)) FILTER (km IS NOT NULL) AS accidents,
       accidents / (km_final - km_inicial) AS accidents_per_km
FROM {normalise_segments} segment
LEFT JOIN {accident_rows} accident
  ON accident.highway = segment.highway AND km BETWEEN km_inicial AND km_final
WHERE segment.highway IS NOT NULL AND km_inicial < km_final
GROUP BY 1, 2, 3
