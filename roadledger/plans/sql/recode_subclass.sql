SELECT source_year, cod_concessionaria, num_ocorrencia,
       desc_tipo_acid_concessionaria AS typed, subclasse AS label
FROM {described_accidents}
