SELECT *, data_ocorrencia // 10000 AS source_year
FROM road_occurrences
WHERE data_ocorrencia BETWEEN 20200101 AND 20261116
  AND data_ocorrencia % 10000 BETWEEN 101 AND 1231
