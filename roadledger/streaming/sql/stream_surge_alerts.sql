SELECT highway, date_trunc('hour', moment) - to_hours(earlier) AS window_start, count(*) AS events,
       min(moment) AS first_at, max(moment) AS last_at
FROM (SELECT DISTINCT cod_concessionaria, num_ocorrencia, highway, moment FROM {timed_incidents}),
     range(3) hours(earlier)
GROUP BY ALL
HAVING events >= 3
