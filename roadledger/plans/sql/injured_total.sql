SELECT source_year, cod_concessionaria, num_ocorrencia,
       vitima_leve, vitima_moderada, vitima_grave, feridos
FROM {classify_severity}
