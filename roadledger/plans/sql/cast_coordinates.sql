SELECT source_year, cod_concessionaria, num_ocorrencia, cod_latitude, cod_longitude,
       reported_latitude AS latitude, reported_longitude AS longitude
FROM {described_accidents}
