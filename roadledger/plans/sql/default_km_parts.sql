SELECT source_year, cod_concessionaria, num_ocorrencia,
       ifnull(num_km, 0) AS num_km, ifnull(qtd_complemento, 0) AS qtd_complemento
FROM {extract_accidents}
