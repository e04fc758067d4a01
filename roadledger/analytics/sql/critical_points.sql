WITH sites AS (
    SELECT cod_concessionaria, highway, num_km, count(*) AS accidents,
           sum(injured)::BIGINT AS injured, sum(deaths)::BIGINT AS deaths,
           list_unique(flatten(list(years)))::INT AS years_affected
    FROM (
        SELECT cod_concessionaria, num_ocorrencia, highway, num_km, injured, deaths,
               list(year(day)) AS years
        FROM {dated_accident_rows}
        WHERE num_km IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT cod_concessionaria,
       row_number() OVER (
           PARTITION BY cod_concessionaria
           ORDER BY deaths DESC, injured DESC, accidents DESC, highway, num_km
       )::INT AS rank_no,
       * EXCLUDE (cod_concessionaria)
FROM sites
QUALIFY rank_no <= 10
