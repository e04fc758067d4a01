SELECT highway, num_km, count(*) AS accidents, sum(injured)::BIGINT AS injured,
       sum(deaths)::BIGINT AS deaths
FROM (
    SELECT DISTINCT cod_concessionaria, num_ocorrencia, highway, num_km, injured, deaths
    FROM {accident_rows}
    WHERE num_km IS NOT NULL
)
GROUP BY ALL
