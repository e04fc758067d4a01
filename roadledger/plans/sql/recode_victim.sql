SELECT cod_concessionaria, num_ocorrencia, cod_situacao, canonical AS severity
FROM accident_victims
JOIN label_lookups ON lookup_name = 'victim' AND raw_value = cod_situacao::VARCHAR
WHERE cod_status = 'F' AND cod_concessionaria IS NOT NULL AND num_ocorrencia IS NOT NULL
  AND canonical IN ('ILESA', 'LEVE', 'MODERADA', 'GRAVE', 'FATAL', 'SEMINFO')
