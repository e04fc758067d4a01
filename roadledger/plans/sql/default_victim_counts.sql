SELECT source_year, cod_concessionaria, num_ocorrencia, coalesce(COLUMNS('^vitima'), 0)
FROM {attach_victims}
