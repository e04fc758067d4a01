SELECT *,
       vitima_leve + vitima_moderada + vitima_grave AS feridos,
       CASE WHEN vitima_fatal > 0 THEN 'ACIDENTE FATAL'
            WHEN feridos > 0 THEN 'ACIDENTE COM FERIDOS'
            ELSE 'ACIDENTE SEM VITIMAS' END AS categoria
FROM {attach_vehicles} vehicles
JOIN {default_victim_counts} victims USING (source_year, cod_concessionaria, num_ocorrencia)
