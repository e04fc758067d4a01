SELECT source_year, cod_concessionaria, num_ocorrencia, nome_reduzido_rodovia, nome_municipio, km,
       km_inicial, km_final, municipio AS segment_municipio, reg_adm_sp AS regiao_administrativa,
       regional_der, jurisdicao
FROM {described_accidents} accident
LEFT JOIN {normalise_segments} segment
  ON highway = nome_reduzido_rodovia AND km BETWEEN km_inicial AND km_final
