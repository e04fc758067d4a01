SELECT source_year, cod_concessionaria, num_ocorrencia,
       desc_local_ocorr_concessionaria AS typed, local_ocorrencia AS label
FROM {described_accidents}
