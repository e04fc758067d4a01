SELECT source_year, cod_concessionaria, num_ocorrencia, vitima_fatal, feridos, categoria
FROM {classify_severity}
