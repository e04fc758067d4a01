SELECT *
FROM occurrence_revisions
WHERE cod_concessionaria IS NOT NULL AND num_ocorrencia IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cod_concessionaria, num_ocorrencia ORDER BY revised_at DESC, revision_id DESC
) = 1
