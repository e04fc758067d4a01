SELECT day AS report_day, cod_concessionaria, count(*) AS accidents,
       sum(injured)::BIGINT AS injured, sum(deaths)::BIGINT AS deaths
FROM (SELECT DISTINCT cod_concessionaria, num_ocorrencia, day, injured, deaths FROM {accident_rows})
WHERE day IS NOT NULL
GROUP BY ALL
