WITH once AS (
    SELECT DISTINCT cod_concessionaria, num_ocorrencia, year(day) AS year, injured, deaths
    FROM {dated_accident_rows}
), series AS (
    SELECT cod_concessionaria, year::INT AS accident_year, count(num_ocorrencia) AS accidents,
           count(*) FILTER (deaths > 0) AS fatal_accidents,
           ifnull(sum(injured), 0)::BIGINT AS injured, ifnull(sum(deaths), 0)::BIGINT AS deaths
    FROM (SELECT * FROM (SELECT DISTINCT cod_concessionaria FROM once), range(2020, 2027) y(year))
    LEFT JOIN once USING (cod_concessionaria, year)
    GROUP BY ALL
)
SELECT *, (accidents - lag(accidents) OVER by_year) / nullif(lag(accidents) OVER by_year, 0)
              AS accident_change
FROM series
WINDOW by_year AS (PARTITION BY cod_concessionaria ORDER BY accident_year)
