SELECT * FROM accident_vehicles WHERE desc_grupo_veic_concessionaria <> ''
