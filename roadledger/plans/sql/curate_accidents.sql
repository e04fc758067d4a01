SELECT DISTINCT * EXCLUDE (num_km, qtd_complemento) FROM {rename_columns}
