SELECT source_year, cod_concessionaria, num_ocorrencia,
       cod_concessionaria::VARCHAR AS typed, concessionaria AS label
FROM {described_accidents}
