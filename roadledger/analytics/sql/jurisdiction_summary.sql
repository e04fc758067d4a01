SELECT source_year, jurisdicao, regional_der, count(*) AS acidentes,
       count(*) FILTER (categoria = 'ACIDENTE FATAL') AS fatal_accidents,
       count(*) FILTER (categoria = 'ACIDENTE COM FERIDOS') AS injury_accidents,
       count(*) FILTER (categoria = 'ACIDENTE SEM VITIMAS') AS victimless_accidents,
       count(DISTINCT rodovia) AS highways, count(DISTINCT concessionaria) AS concessionaires
FROM {curate_accidents}
GROUP BY ALL
