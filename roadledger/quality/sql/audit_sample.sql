SELECT cod_concessionaria, num_ocorrencia,
       CASE WHEN deaths > 0 THEN 'ACIDENTE FATAL'
            WHEN injured > 0 THEN 'ACIDENTE COM FERIDOS'
            ELSE 'ACIDENTE SEM VITIMAS' END AS categoria,
       count(*) OVER (PARTITION BY cod_concessionaria, categoria) AS stratum_size,
       stratum_size / ceil(stratum_size / 50) AS weight
FROM {accidents}
QUALIFY row_number() OVER (
    PARTITION BY cod_concessionaria, categoria
    ORDER BY sha256(cod_concessionaria || ':' || num_ocorrencia)
) <= ceil(stratum_size / 50)
