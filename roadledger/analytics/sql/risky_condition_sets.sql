WITH described AS (
    SELECT categoria <> 'ACIDENTE SEM VITIMAS' AS is_harmful,
           [entry.key || '=' || entry.value FOR entry IN map_entries(MAP {
               'classe': classe, 'condicao_meteriologica': condicao_meteriologica,
               'iluminacao': iluminacao, 'local_ocorrencia': local_ocorrencia,
               'pavimento': pavimento, 'perfil_pista': perfil_pista, 'tipo_pista': tipo_pista,
               'tracado_pista': tracado_pista, 'visibilidade': visibilidade
           }) IF @says_something(entry.value)] AS items
    FROM {curate_accidents}
), subsets AS (
    SELECT is_harmful, list_filter(items, lambda item, place: mask >> (place - 1) & 1 = 1) AS chosen
    FROM (SELECT *, unnest(range(1, 1 << len(items))) AS mask FROM described)
), overall AS (
    SELECT count(*) AS all_rows, count(*) FILTER (is_harmful) AS all_harmful FROM described
)
SELECT array_to_string(chosen, '|') AS item_set, len(chosen)::INT AS item_count, acidentes, harmful,
       (harmful / acidentes) / (all_harmful / all_rows) AS lift
FROM (
    SELECT chosen, count(*) AS acidentes, count(*) FILTER (is_harmful) AS harmful
    FROM subsets
    GROUP BY ALL
), overall
WHERE all_harmful > 0 AND 100 * acidentes >= all_rows
  AND 5 * harmful * all_rows >= 6 * acidentes * all_harmful
