WITH curated AS {curate_accidents},
outputs AS (
    SELECT 'csv_' || year AS output_name, 24 AS column_count FROM range(2020, 2027) years(year)
    UNION ALL VALUES ('bi', 54), ('spatial', 60)
), contents AS (
    SELECT 'csv_' || source_year AS output_name, * FROM curated
    UNION ALL SELECT 'bi', * FROM curated
    UNION ALL SELECT 'spatial', * FROM curated WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT output_name, count(source_year) AS row_count, column_count,
       ifnull(sum(vitima_ilesa), 0)::BIGINT AS unhurt,
       ifnull(sum(vitima_fatal), 0)::BIGINT AS deaths,
       min(data) AS first_day, max(data) AS last_day
FROM outputs
LEFT JOIN contents USING (output_name)
GROUP BY ALL
