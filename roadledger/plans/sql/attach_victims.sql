SELECT *
FROM {accident_years} accident
LEFT JOIN {pivot_victims} counts USING (source_year, cod_concessionaria, num_ocorrencia)
