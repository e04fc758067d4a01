SELECT vehicle_type, sum(vehicles)::BIGINT AS vehicles, count(*) AS accidents,
       count(*) FILTER (deaths > 0) AS fatal_accidents, sum(injured)::BIGINT AS injured,
       sum(deaths)::BIGINT AS deaths, fatal_accidents / count(*) AS fatal_share
FROM {count_vehicles_by_type} involved
JOIN {accidents} accident USING (cod_concessionaria, num_ocorrencia)
GROUP BY vehicle_type
