WITH variants AS (
    SELECT 'road_occurrences' AS table_name, *, count(*) AS copies
    FROM road_occurrences GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'accident_details' AS table_name, *, count(*) AS copies
    FROM accident_details GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'accident_vehicles' AS table_name, *, count(*) AS copies
    FROM accident_vehicles GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'accident_victims' AS table_name, *, count(*) AS copies
    FROM accident_victims GROUP BY ALL
), per_key AS (
    SELECT table_name, cod_concessionaria AS code, num_ocorrencia AS number,
           sum(copies) AS n, count(*) AS variants
    FROM variants
    GROUP BY ALL
), marked AS (
    SELECT *, code IS NOT NULL AND number IS NOT NULL AS keyed,
           NOT EXISTS (
               SELECT 1 FROM road_occurrences
               WHERE cod_concessionaria = code AND num_ocorrencia = number
           ) AS orphan
    FROM per_key
)
SELECT table_name,
       ifnull(sum(n), 0)::BIGINT AS total_rows,
       ifnull(sum(n) FILTER (NOT keyed), 0)::BIGINT AS keyless_rows,
       count(*) FILTER (keyed) AS distinct_keys,
       count(*) FILTER (keyed AND n > 1) AS repeated_keys,
       count(*) FILTER (keyed AND variants > 1) AS conflicting_keys,
       ifnull(sum(n) FILTER (keyed AND orphan), 0)::BIGINT AS orphan_rows,
       ifnull(max(n) FILTER (keyed), 0)::BIGINT AS most_rows
FROM (
    VALUES ('road_occurrences'), ('accident_details'), ('accident_vehicles'), ('accident_victims')
) names(table_name)
LEFT JOIN marked USING (table_name)
GROUP BY ALL
