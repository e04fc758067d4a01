SELECT source_year, cod_concessionaria, num_ocorrencia, num_km, qtd_complemento, km, metre_km
FROM {described_accidents}
