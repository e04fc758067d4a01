SELECT source_year, cod_concessionaria, num_ocorrencia, km,
       ifnull(nullif(nome_municipio, 'NÃO INFORMADO'), segment_municipio) AS municipio,
       regiao_administrativa, regional_der, jurisdicao
FROM {join_road_segments}
