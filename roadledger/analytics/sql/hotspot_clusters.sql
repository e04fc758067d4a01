WITH RECURSIVE dense AS MATERIALIZED (
    SELECT *
    FROM (
        SELECT floor(100 * latitude)::INT AS cell_y, floor(100 * longitude)::INT AS cell_x,
               count(DISTINCT (cod_concessionaria, num_ocorrencia)) AS accidents
        FROM {accident_rows}
        WHERE has_point
        GROUP BY ALL
    )
    QUALIFY 2 * accidents * count(*) OVER () >= 3 * sum(accidents) OVER ()
), reached AS (
    SELECT *, cell_y AS y, cell_x AS x, accidents AS n FROM dense
    UNION
    SELECT reached.cell_y, reached.cell_x, reached.accidents, dense.*
    FROM reached JOIN dense ON abs(dense.cell_y - y) <= 1 AND abs(dense.cell_x - x) <= 1
)
SELECT cell_y, cell_x, accidents, min([y, x])[1] AS cluster_y, min([y, x])[2] AS cluster_x,
       count(*) AS cluster_cells, sum(n)::BIGINT AS cluster_accidents
FROM reached
GROUP BY ALL
