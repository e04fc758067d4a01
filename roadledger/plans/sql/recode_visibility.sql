SELECT source_year, cod_concessionaria, num_ocorrencia,
       desc_cond_visibil_concessionaria AS typed, visibilidade AS label
FROM {described_accidents}
