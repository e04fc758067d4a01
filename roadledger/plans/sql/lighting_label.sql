SELECT source_year, cod_concessionaria, num_ocorrencia, ind_iluminacao, iluminacao
FROM {described_accidents}
