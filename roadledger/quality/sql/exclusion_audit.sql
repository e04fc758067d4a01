WITH progress AS (
    SELECT cod_concessionaria, num_ocorrencia,
           max(CASE WHEN (data_ocorrencia BETWEEN 20200101 AND 20261116
                          AND data_ocorrencia % 10000 BETWEEN 101 AND 1231) IS NOT TRUE
                        THEN '1 outside_period'
                    WHEN cod_status IS DISTINCT FROM 'F' THEN '2 occurrence_not_final'
                    WHEN ind_relatorio_concessionaria IS DISTINCT FROM 1 THEN '3 not_reportable'
                    WHEN ind_fora_concessao <> 0 THEN '4 outside_concession'
                    WHEN ind_nao_localizado <> 0 THEN '5 not_located'
                    WHEN ifnull(nome_reduzido_rodovia, 'FORA') IN ('SP000', 'FORA')
                        THEN '6 no_highway'
                    ELSE '7 kept' END)[3:] AS furthest
    FROM road_occurrences
    GROUP BY ALL
)
SELECT cod_concessionaria,
       if(cod_status = 'F', ifnull(furthest, 'no_occurrence'), 'accident_not_final') AS outcome,
       count(*) AS records
FROM accident_details
LEFT JOIN progress USING (cod_concessionaria, num_ocorrencia)
GROUP BY ALL
