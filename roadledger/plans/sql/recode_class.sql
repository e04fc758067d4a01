SELECT source_year, cod_concessionaria, num_ocorrencia,
       desc_class_acid_concessionaria AS typed, classe AS label
FROM {described_accidents}
