SELECT * FROM {accident_rows} WHERE day BETWEEN DATE '2020-01-01' AND DATE '2026-11-16'
