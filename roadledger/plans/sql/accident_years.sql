SELECT DISTINCT source_year, cod_concessionaria, num_ocorrencia FROM {extract_accidents}
