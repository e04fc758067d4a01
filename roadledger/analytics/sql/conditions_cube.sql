SELECT condicao_meteriologica, visibilidade, iluminacao, count(*) AS acidentes,
       count(*) FILTER (vitima_fatal > 0) AS fatal_accidents,
       ifnull(sum(feridos), 0)::BIGINT AS feridos,
       ifnull(sum(vitima_fatal), 0)::BIGINT AS vitima_fatal
FROM {curate_accidents}
GROUP BY CUBE (condicao_meteriologica, visibilidade, iluminacao)
