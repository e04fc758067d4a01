SELECT * EXCLUDE (source_year) FROM {curate_accidents}
