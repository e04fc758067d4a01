SELECT source_year, vehicle.* EXCLUDE (cod_status)
FROM accident_vehicles vehicle
JOIN {filter_year_periods} occurrence USING (cod_concessionaria, num_ocorrencia)
WHERE vehicle.cod_status = 'F'
