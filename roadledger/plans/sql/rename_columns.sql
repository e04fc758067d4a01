WITH placed AS (
    SELECT accident.*, involved.* EXCLUDE (source_year, cod_concessionaria, num_ocorrencia),
           municipio, reg_adm_sp, regional_der, jurisdicao
    FROM {accidents_at_markers} accident
    JOIN {classify_severity} involved USING (source_year, cod_concessionaria, num_ocorrencia)
    LEFT JOIN {normalise_segments} segment
      ON highway = nome_reduzido_rodovia AND km BETWEEN km_inicial AND km_final
)
SELECT DISTINCT * FROM {standardised_rows}
