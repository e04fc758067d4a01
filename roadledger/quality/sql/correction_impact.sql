SELECT *
FROM (
    SELECT source_year, count(*) AS acidentes, sum(feridos)::BIGINT AS feridos,
           sum(vitima_fatal)::BIGINT AS vitima_fatal
    FROM {curate_accidents}
    GROUP BY ALL
)
JOIN (
    SELECT source_year, count(*) AS acidentes_corrected, sum(feridos)::BIGINT AS feridos_corrected,
           sum(vitima_fatal)::BIGINT AS vitima_fatal_corrected
    FROM {curate_corrected}
    GROUP BY ALL
) USING (source_year)
