SELECT source_year, cod_concessionaria, num_ocorrencia, nome_reduzido_rodovia, id_extensao
FROM {described_accidents}
