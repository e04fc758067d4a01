SELECT highway,
       count(*) FILTER (is_now) AS accidents_now,
       count(*) FILTER (NOT is_now) AS accidents_before,
       sum(if(is_now, injured, 0))::BIGINT AS injured_now,
       sum(if(is_now, 0, injured))::BIGINT AS injured_before,
       sum(if(is_now, deaths, 0))::BIGINT AS deaths_now,
       sum(if(is_now, 0, deaths))::BIGINT AS deaths_before,
       (accidents_now - accidents_before) / nullif(accidents_before, 0) AS accident_change
FROM (
    SELECT DISTINCT cod_concessionaria, num_ocorrencia, highway, year(day) = 2026 AS is_now,
           injured, deaths
    FROM {accident_rows}
    WHERE day BETWEEN '2026-01-01' AND '2026-11-16' OR day BETWEEN '2025-01-01' AND '2025-11-16'
)
GROUP BY highway
