SELECT * FROM {curate_accidents} WHERE data = DATE '2026-11-15'
