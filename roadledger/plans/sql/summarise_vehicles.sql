SELECT source_year, cod_concessionaria, num_ocorrencia,
       string_agg(vehicle_type || '=' || n, '|' ORDER BY vehicle_type) AS veiculos_envolvidos,
       sum(n)::BIGINT AS vehicles
FROM (
    SELECT source_year, cod_concessionaria, num_ocorrencia, vehicle_type, count(*) AS n
    FROM {recode_vehicle} vehicle
    JOIN {filter_year_periods} occurrence USING (cod_concessionaria, num_ocorrencia)
    GROUP BY ALL
)
GROUP BY ALL
