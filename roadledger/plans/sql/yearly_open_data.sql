SELECT data, hora, concessionaria, rodovia, km, sentido, latitude, longitude, classe, subclasse,
       causa_provavel, COLUMNS('^vitima'), veiculos_envolvidos, visibilidade,
       condicao_meteriologica, municipio, regiao_administrativa, regional_der, jurisdicao,
       source_year
FROM {curate_accidents}
