-- The incidents whose key has a final detail, each with the casualties of its key.
SELECT incident.*, ifnull(injured, 0) AS injured, ifnull(deaths, 0) AS deaths
FROM {incidents} incident
SEMI JOIN {final_details} detail USING (cod_concessionaria, num_ocorrencia)
LEFT JOIN (
    SELECT cod_concessionaria, num_ocorrencia,
           count(*) FILTER (severity IN ('LEVE', 'MODERADA', 'GRAVE')) AS injured,
           count(*) FILTER (severity = 'FATAL') AS deaths
    FROM {recode_victim}
    GROUP BY ALL
) casualties USING (cod_concessionaria, num_ocorrencia)
