WITH lines AS (
    SELECT data AS report_day, false AS is_total, concessionaria, count(*) AS acidentes,
           sum(feridos)::BIGINT AS feridos, sum(vitima_fatal)::BIGINT AS vitima_fatal
    FROM {curate_accidents}
    WHERE data <= DATE '2026-11-15'
    GROUP BY ALL
)
SELECT * FROM lines
UNION ALL
SELECT day::DATE, true, 'TOTAL', ifnull(sum(acidentes), 0)::BIGINT, ifnull(sum(feridos), 0)::BIGINT,
       ifnull(sum(vitima_fatal), 0)::BIGINT
FROM generate_series(DATE '2020-01-01', DATE '2026-11-15', INTERVAL 1 DAY) days(day)
LEFT JOIN lines ON report_day = day
GROUP BY day
