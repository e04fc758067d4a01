SELECT vehicle.* EXCLUDE (cod_status),
       coalesce(canonical, @label(desc_grupo_veic_concessionaria)) AS vehicle_type
FROM {filter_vehicle_labels} vehicle
LEFT JOIN label_lookups
  ON lookup_name = 'vehicle' AND raw_value = @label(desc_grupo_veic_concessionaria)
WHERE cod_status = 'F' AND cod_concessionaria IS NOT NULL AND num_ocorrencia IS NOT NULL
