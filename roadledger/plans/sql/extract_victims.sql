SELECT source_year, victim.* EXCLUDE (cod_status)
FROM accident_victims victim
JOIN {filter_year_periods} occurrence USING (cod_concessionaria, num_ocorrencia)
WHERE victim.cod_status = 'F'
