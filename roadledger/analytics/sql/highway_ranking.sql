WITH ranked AS (
    SELECT *, (rank() OVER (PARTITION BY accident_year ORDER BY deaths DESC, accidents DESC))::INT
                  AS rank_no
    FROM (
        SELECT accident_year, highway, count(*) AS accidents, sum(injured)::BIGINT AS injured,
               sum(deaths)::BIGINT AS deaths
        FROM (
            SELECT DISTINCT cod_concessionaria, num_ocorrencia, year(day)::INT AS accident_year,
                   highway, injured, deaths
            FROM {dated_accident_rows}
        )
        GROUP BY ALL
    )
)
SELECT ranked.*, earlier.rank_no AS previous_rank
FROM ranked
LEFT JOIN ranked earlier
  ON earlier.highway = ranked.highway AND earlier.accident_year = ranked.accident_year - 1
