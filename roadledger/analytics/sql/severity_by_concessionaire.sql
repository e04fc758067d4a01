SELECT concessionaria, categoria, count(*) AS acidentes, sum(feridos)::BIGINT AS feridos,
       sum(vitima_fatal)::BIGINT AS vitima_fatal,
       count(*) / sum(count(*)) OVER (PARTITION BY concessionaria) AS accident_share
FROM {curate_accidents}
GROUP BY concessionaria, categoria
