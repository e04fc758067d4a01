WITH series AS (
    SELECT day::DATE AS accident_day, count(num_ocorrencia) AS accidents,
           ifnull(sum(injured), 0)::BIGINT AS injured, ifnull(sum(deaths), 0)::BIGINT AS deaths
    FROM generate_series(DATE '2020-01-01', DATE '2026-11-16', INTERVAL 1 DAY) days(day)
    LEFT JOIN (
        SELECT DISTINCT cod_concessionaria, num_ocorrencia, day, injured, deaths
        FROM {accident_rows}
    ) USING (day)
    GROUP BY ALL
)
SELECT *,
       if(accident_day >= '2020-01-07',
          avg(accidents) OVER (ORDER BY accident_day ROWS 6 PRECEDING), NULL) AS mean_7d,
       (sum(deaths) OVER (PARTITION BY year(accident_day) ORDER BY accident_day))::BIGINT
           AS deaths_to_date
FROM series
