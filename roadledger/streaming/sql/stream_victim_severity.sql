SELECT cod_concessionaria, num_ocorrencia, count(*) AS victims,
       count(*) FILTER (severity IN ('LEVE', 'MODERADA', 'GRAVE')) AS feridos,
       count(*) FILTER (severity = 'FATAL') AS vitima_fatal,
       CASE WHEN vitima_fatal > 0 THEN 'ACIDENTE FATAL'
            WHEN feridos > 0 THEN 'ACIDENTE COM FERIDOS'
            ELSE 'ACIDENTE SEM VITIMAS' END AS categoria
FROM {recode_victim}
GROUP BY cod_concessionaria, num_ocorrencia
