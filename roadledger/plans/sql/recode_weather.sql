SELECT source_year, cod_concessionaria, num_ocorrencia,
       desc_cond_meteorol_concessionaria AS typed, condicao_meteriologica AS label
FROM {described_accidents}
