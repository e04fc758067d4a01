SELECT cells_per_degree, floor(latitude * cells_per_degree)::INT AS cell_y,
       floor(longitude * cells_per_degree)::INT AS cell_x, count(*) AS acidentes,
       sum(feridos)::BIGINT AS feridos, sum(vitima_fatal)::BIGINT AS vitima_fatal,
       avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude
FROM {curate_accidents}, (VALUES (1), (10), (100)) resolutions(cells_per_degree)
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY ALL
