WITH week AS (
    SELECT weekday::INT AS weekday_no, hour::INT AS hour_no, count(num_ocorrencia) AS accidents,
           count(*) FILTER (deaths > 0) AS fatal_accidents
    FROM (SELECT * FROM range(1, 8) weekdays(weekday), range(24) hours(hour))
    LEFT JOIN (
        SELECT DISTINCT cod_concessionaria, num_ocorrencia, deaths,
               isodow(moment) AS weekday, hour(moment) AS hour
        FROM {accident_rows}
    ) USING (weekday, hour)
    GROUP BY ALL
)
SELECT *, accidents / nullif(sum(accidents) OVER (), 0) AS accident_share,
       fatal_accidents / nullif(accidents, 0) AS fatal_share
FROM week
