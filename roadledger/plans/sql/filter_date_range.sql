SELECT * FROM road_occurrences WHERE data_ocorrencia BETWEEN 20200101 AND 20261116
