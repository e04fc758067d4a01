SELECT DISTINCT cod_concessionaria, num_ocorrencia, injured, deaths FROM {accident_rows}
