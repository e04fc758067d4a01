WITH areas AS (
    SELECT CASE WHEN regiao_administrativa IS NULL THEN 'total'
                WHEN municipio IS NULL THEN 'region'
                ELSE 'municipality' END AS area_level,
           regiao_administrativa, municipio, count(*) AS acidentes,
           ifnull(sum(feridos), 0)::BIGINT AS feridos,
           ifnull(sum(vitima_fatal), 0)::BIGINT AS vitima_fatal
    FROM {curate_accidents}
    GROUP BY ROLLUP (regiao_administrativa, municipio)
)
SELECT *, acidentes / CASE area_level
              WHEN 'municipality' THEN max(acidentes) OVER (PARTITION BY regiao_administrativa)
              WHEN 'region' THEN max(acidentes) OVER () END AS parent_share
FROM areas
