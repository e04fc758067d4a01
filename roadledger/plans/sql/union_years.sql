SELECT * FROM {curate_accidents}
