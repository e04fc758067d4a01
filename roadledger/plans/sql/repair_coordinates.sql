SELECT source_year, cod_concessionaria, num_ocorrencia, nome_reduzido_rodovia, num_km,
       latitude, longitude
FROM {accidents_at_markers}
