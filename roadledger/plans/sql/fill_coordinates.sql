SELECT source_year, cod_concessionaria, num_ocorrencia, cod_latitude, cod_longitude,
       latitude, longitude
FROM {accidents_at_markers}
