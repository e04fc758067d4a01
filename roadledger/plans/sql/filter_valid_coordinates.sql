SELECT * FROM {curate_accidents} WHERE latitude IS NOT NULL AND longitude IS NOT NULL
