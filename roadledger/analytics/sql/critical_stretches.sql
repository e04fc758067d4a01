WITH sites AS {site_figures},
critical AS (
    SELECT highway, num_km FROM sites
    QUALIFY accidents >= 2 * avg(accidents) OVER (PARTITION BY highway)
), starts AS (
    SELECT * FROM critical
    QUALIFY ifnull(num_km::BIGINT - lag(num_km) OVER (PARTITION BY highway ORDER BY num_km), 3) > 2
), stretches AS (
    SELECT highway, from_km, max(num_km) AS to_km, count(*) AS critical_sites
    FROM (
        SELECT critical.*, max(starts.num_km) AS from_km
        FROM critical JOIN starts USING (highway)
        WHERE starts.num_km <= critical.num_km
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT stretches.*, sum(accidents)::BIGINT AS accidents
FROM stretches JOIN sites USING (highway)
WHERE num_km BETWEEN from_km AND to_km
GROUP BY ALL
