WITH openings AS (
    SELECT *, struct_pack(is_deleted, cod_status, data_ocorrencia, nome_reduzido_rodovia, num_km)
                  AS state
    FROM (SELECT DISTINCT * FROM occurrence_revisions)
    WHERE cod_concessionaria IS NOT NULL AND num_ocorrencia IS NOT NULL
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY cod_concessionaria, num_ocorrencia ORDER BY revised_at, revision_id
    )
)
SELECT cod_concessionaria, num_ocorrencia, (row_number() OVER in_order)::INT AS version_no,
       revision_id, revised_at AS valid_from, lead(revised_at) OVER in_order AS valid_to, state.*
FROM openings
WINDOW in_order AS (
    PARTITION BY cod_concessionaria, num_ocorrencia ORDER BY revised_at, revision_id
)
