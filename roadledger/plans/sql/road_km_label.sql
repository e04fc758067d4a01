SELECT source_year, cod_concessionaria, num_ocorrencia, nome_reduzido_rodovia, num_km, rodovia_km
FROM {described_accidents}
