SELECT * EXCLUDE (highway) FROM {normalise_segments} WHERE administracao = 'AGENCIA'
