SELECT source_year, cod_concessionaria, num_ocorrencia,
       desc_perfil_pista AS typed, perfil_pista AS label
FROM {described_accidents}
