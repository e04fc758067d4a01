SELECT source_year, cod_concessionaria, num_ocorrencia,
       cod_sentido_pista AS typed, sentido AS label
FROM {described_accidents}
