SELECT source_year, cod_concessionaria, num_ocorrencia, nome_municipio,
       ifnull(nullif(nome_municipio, 'NÃO INFORMADO'), segment_municipio) AS municipio
FROM {join_road_segments}
