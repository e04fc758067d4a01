SELECT concessionaria, count(*) AS acidentes, sum(feridos)::BIGINT AS feridos,
       sum(vitima_fatal)::BIGINT AS vitima_fatal
FROM {filter_previous_day}
GROUP BY ALL
