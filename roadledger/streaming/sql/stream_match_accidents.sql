SELECT source_year, cod_concessionaria, num_ocorrencia, data_ocorrencia, hora_ocorrencia,
       nome_reduzido_rodovia, num_km, cod_causa_provavel, desc_class_acid_concessionaria
FROM {extract_accidents}
