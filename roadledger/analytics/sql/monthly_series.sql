WITH once AS (
    SELECT DISTINCT cod_concessionaria, num_ocorrencia, highway, date_trunc('month', day) AS month,
           deaths
    FROM {dated_accident_rows}
), series AS (
    SELECT highway, month::DATE AS month_start, count(num_ocorrencia) AS accidents,
           ifnull(sum(deaths), 0)::BIGINT AS deaths
    FROM (
        SELECT *
        FROM (SELECT DISTINCT highway FROM once),
             generate_series(DATE '2020-01-01', DATE '2026-11-01', INTERVAL 1 MONTH) months(month)
    )
    LEFT JOIN once USING (highway, month)
    GROUP BY ALL
)
SELECT *,
       if(month_start >= '2020-12-01', sum(accidents) OVER twelve, NULL)::BIGINT AS accidents_12m,
       if(month_start >= '2020-12-01', sum(deaths) OVER twelve, NULL)::BIGINT AS deaths_12m
FROM series
WINDOW twelve AS (PARTITION BY highway ORDER BY month_start ROWS 11 PRECEDING)
