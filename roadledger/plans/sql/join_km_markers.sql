SELECT source_year, cod_concessionaria, num_ocorrencia, nome_reduzido_rodovia, num_km, lat, lon
FROM {accidents_at_markers}
