SELECT source_year, cod_concessionaria, num_ocorrencia,
       count(*) FILTER (severity = 'ILESA') AS vitima_ilesa,
       count(*) FILTER (severity = 'LEVE') AS vitima_leve,
       count(*) FILTER (severity = 'MODERADA') AS vitima_moderada,
       count(*) FILTER (severity = 'GRAVE') AS vitima_grave,
       count(*) FILTER (severity = 'FATAL') AS vitima_fatal,
       count(*) FILTER (severity = 'SEMINFO') AS vitimas_sem_info
FROM {recode_victim} victim
JOIN {filter_year_periods} occurrence USING (cod_concessionaria, num_ocorrencia)
GROUP BY ALL
