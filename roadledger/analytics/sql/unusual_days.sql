WITH counts AS (
    SELECT cod_concessionaria, day AS accident_day, count(DISTINCT num_ocorrencia) AS accidents
    FROM {accident_rows}
    GROUP BY ALL
), compared AS (
    SELECT counts.*, ifnull(sum(earlier.accidents), 0) / 8 AS expected
    FROM counts
    LEFT JOIN counts earlier
      ON earlier.cod_concessionaria = counts.cod_concessionaria
     AND counts.accident_day - earlier.accident_day IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL
)
SELECT *, (accidents - expected) / sqrt(expected + 1) AS score
FROM compared
WHERE score >= 2.5 AND accident_day BETWEEN '2020-01-01' AND '2026-11-16'
