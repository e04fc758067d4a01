SELECT one.vehicle_type AS type_a, other.vehicle_type AS type_b, count(*) AS accidents,
       count(*) FILTER (deaths > 0) AS fatal_accidents
FROM {accidents} accident
JOIN {count_vehicles_by_type} one USING (cod_concessionaria, num_ocorrencia)
JOIN {count_vehicles_by_type} other USING (cod_concessionaria, num_ocorrencia)
WHERE type_a < type_b OR type_a = type_b AND one.vehicles > 1
GROUP BY ALL
