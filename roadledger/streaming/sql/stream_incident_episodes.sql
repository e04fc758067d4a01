WITH paused AS (
    SELECT *, epoch(moment - lag(moment) OVER (PARTITION BY highway, num_km ORDER BY moment))
                  AS pause
    FROM (
        SELECT DISTINCT cod_concessionaria, num_ocorrencia, highway, num_km, moment
        FROM {timed_incidents}
        WHERE num_km IS NOT NULL
    )
)
SELECT highway, num_km, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS events
FROM (
    SELECT *, count(*) FILTER (pause > 3600) OVER (PARTITION BY highway, num_km ORDER BY moment)
                  AS episode
    FROM paused
)
GROUP BY highway, num_km, episode
HAVING events > 1
