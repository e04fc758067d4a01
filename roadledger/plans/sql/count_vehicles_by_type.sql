SELECT cod_concessionaria, num_ocorrencia, vehicle_type, count(*) AS vehicles
FROM {recode_vehicle}
GROUP BY ALL
