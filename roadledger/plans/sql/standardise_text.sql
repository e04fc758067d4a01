SELECT source_year, cod_concessionaria, num_ocorrencia, free_text.* FROM {described_accidents}
