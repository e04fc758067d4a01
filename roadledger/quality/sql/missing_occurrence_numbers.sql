WITH runs AS (
    SELECT cod_concessionaria, num_ocorrencia + 1 AS first_missing,
           lead(num_ocorrencia) OVER (PARTITION BY cod_concessionaria ORDER BY num_ocorrencia) - 1
               AS last_missing
    FROM road_occurrences
    WHERE cod_concessionaria IS NOT NULL
    QUALIFY first_missing <= last_missing
)
SELECT *, last_missing - first_missing + 1 AS missing,
       (SELECT count(DISTINCT num_ocorrencia)
        FROM accident_details detail
        WHERE detail.cod_concessionaria = runs.cod_concessionaria
          AND num_ocorrencia BETWEEN first_missing AND last_missing) AS with_details
FROM runs
