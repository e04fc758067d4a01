WITH events AS (
    SELECT DISTINCT cod_concessionaria, num_ocorrencia, highway, num_km, moment
    FROM {incidents}
    WHERE cod_concessionaria IS NOT NULL AND num_ocorrencia IS NOT NULL
)
SELECT later.*, earlier.cod_concessionaria AS first_concessionaria,
       earlier.num_ocorrencia AS first_ocorrencia,
       try_cast(epoch(later.moment) - epoch(earlier.moment) AS INT) AS seconds_after,
       try_cast(abs(later.num_km::BIGINT - earlier.num_km) AS INT) AS km_apart
FROM events later
SEMI JOIN {final_details} detail USING (cod_concessionaria, num_ocorrencia)
JOIN events earlier USING (highway)
WHERE km_apart <= 2 AND seconds_after BETWEEN 1 AND 7200
  AND (first_concessionaria, first_ocorrencia) <> (later.cod_concessionaria, later.num_ocorrencia)
QUALIFY row_number() OVER (
    PARTITION BY later ORDER BY seconds_after, km_apart, first_concessionaria, first_ocorrencia
) = 1
