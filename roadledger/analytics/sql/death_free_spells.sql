WITH calendar AS (
    SELECT highway, day::DATE AS day, ifnull(is_fatal, false) AS is_fatal
    FROM (
        SELECT *
        FROM (SELECT DISTINCT highway FROM {dated_accident_rows}),
             generate_series(DATE '2020-01-01', DATE '2026-11-16', INTERVAL 1 DAY) days(day)
    )
    LEFT JOIN (
        SELECT DISTINCT highway, day, true AS is_fatal FROM {accident_rows} WHERE deaths > 0
    ) USING (highway, day)
), spells AS (
    SELECT highway, fatal_so_far, count(*) FILTER (NOT is_fatal) AS days,
           min(day) FILTER (NOT is_fatal) AS first_day, max(day) FILTER (NOT is_fatal) AS last_day
    FROM (
        SELECT *, sum(is_fatal::INT) OVER (PARTITION BY highway ORDER BY day) AS fatal_so_far
        FROM calendar
    )
    GROUP BY ALL
)
SELECT highway, max(fatal_so_far)::INT AS fatal_days, max(days)::INT AS longest_days,
       first(first_day ORDER BY days DESC, first_day) AS longest_from,
       first(last_day ORDER BY days DESC, first_day) AS longest_to,
       last(days ORDER BY fatal_so_far)::INT AS current_days
FROM spells
GROUP BY highway
