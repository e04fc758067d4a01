SELECT * EXCLUDE (cod_status), @label(desc_grupo_veic_concessionaria) AS label
FROM accident_vehicles
