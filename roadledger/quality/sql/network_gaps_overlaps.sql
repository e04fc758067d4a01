WITH segments AS (
    SELECT * FROM {normalise_segments} WHERE highway IS NOT NULL AND km_inicial < km_final
), pieces AS (
    SELECT highway, km AS low, lead(km) OVER (PARTITION BY highway ORDER BY km) AS high
    FROM (SELECT DISTINCT highway, unnest([km_inicial, km_final]) AS km FROM segments)
    QUALIFY high IS NOT NULL
), covered AS (
    SELECT pieces.*,
           CASE count(km_inicial) WHEN 0 THEN 'gap' WHEN 1 THEN 'once' ELSE 'overlap' END AS kind
    FROM pieces
    LEFT JOIN segments
      ON segments.highway = pieces.highway AND km_inicial <= low AND high <= km_final
    GROUP BY ALL
), stretches AS (
    SELECT highway, min(low) AS from_km, max(high) AS to_km, kind
    FROM (
        SELECT *, row_number() OVER (PARTITION BY highway ORDER BY low)
                  - row_number() OVER (PARTITION BY highway, kind ORDER BY low) AS run
        FROM covered
    )
    WHERE kind <> 'once'
    GROUP BY highway, kind, run
)
SELECT stretches.*,
       count(DISTINCT (cod_concessionaria, num_ocorrencia)) FILTER (km IS NOT NULL) AS accidents
FROM stretches
LEFT JOIN {accident_rows} accident
  ON accident.highway = stretches.highway AND from_km < km AND km < to_km
GROUP BY ALL
