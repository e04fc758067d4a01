SELECT source_year, concessionaria, id_mits, count(*) AS curated_rows,
       count(DISTINCT [latitude, longitude]) AS points,
       count(DISTINCT [municipio, regiao_administrativa, regional_der, jurisdicao]) AS places,
       (sum(feridos) - max(feridos))::BIGINT AS extra_injured,
       (sum(vitima_fatal) - max(vitima_fatal))::BIGINT AS extra_deaths
FROM {curate_accidents}
GROUP BY ALL
HAVING curated_rows > 1
