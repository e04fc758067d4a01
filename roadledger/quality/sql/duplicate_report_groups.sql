WITH RECURSIVE reports AS MATERIALIZED (
    SELECT DISTINCT cod_concessionaria, num_ocorrencia, highway, num_km, moment FROM {accident_rows}
), links AS MATERIALIZED (
    SELECT DISTINCT cod_concessionaria, one.num_ocorrencia, other.num_ocorrencia AS twin
    FROM reports one
    JOIN reports other USING (cod_concessionaria, highway)
    WHERE one.num_ocorrencia <> other.num_ocorrencia
      AND abs(one.num_km::BIGINT - other.num_km) <= 1
      AND abs(epoch(one.moment) - epoch(other.moment)) <= 300
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.cod_concessionaria, reached.num_ocorrencia, links.twin
    FROM reached
    JOIN links
      ON links.cod_concessionaria = reached.cod_concessionaria
     AND links.num_ocorrencia = reached.twin
)
SELECT cod_concessionaria, num_ocorrencia, min(twin) AS first_ocorrencia, count(*) AS group_size
FROM reached
GROUP BY ALL
