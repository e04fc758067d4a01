SELECT DISTINCT *, ifnull(year(@day(data_ocorrencia)), 0)::INT AS landing_year FROM road_occurrences
