SELECT *
FROM road_occurrences ANTI JOIN occurrence_revisions USING (cod_concessionaria, num_ocorrencia)
UNION ALL
SELECT * EXCLUDE (revision_id, revised_at, is_deleted) FROM {latest_revisions} WHERE NOT is_deleted
