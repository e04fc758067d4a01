SELECT accident.*, veiculos_envolvidos
FROM {accident_years} accident
LEFT JOIN {summarise_vehicles} summary USING (source_year, cod_concessionaria, num_ocorrencia)
