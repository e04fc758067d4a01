SELECT *
FROM {incidents}
WHERE cod_concessionaria IS NOT NULL AND num_ocorrencia IS NOT NULL AND moment IS NOT NULL
  AND day BETWEEN DATE '2020-01-01' AND DATE '2026-11-16'
