WITH as_text AS (
    SELECT source_year, concessionaria AS operator, COLUMNS(* EXCLUDE (source_year))::VARCHAR
    FROM {curate_accidents}
)
SELECT source_year, operator AS concessionaria, column_name, count(*) AS curated_rows,
       count(*) FILTER (@says_something(content) IS NOT TRUE) AS missing,
       missing / curated_rows AS missing_share
FROM as_text
UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (source_year, operator))))
GROUP BY 1, 2, 3
