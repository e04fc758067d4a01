SELECT source_year, cod_concessionaria, num_ocorrencia, data_ocorrencia, hora_ocorrencia, data, hora
FROM {described_accidents}
