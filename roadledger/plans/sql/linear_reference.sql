SELECT source_year, cod_concessionaria, num_ocorrencia, km, rodovia_km, id_extensao
FROM {described_accidents}
