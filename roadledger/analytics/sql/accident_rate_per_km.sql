WITH counts AS (
    SELECT lote, highway, count(*) AS n, sum(deaths) AS dead
    FROM (
        SELECT DISTINCT cod_concessionaria, num_ocorrencia, deaths,
               try_cast(regexp_extract(canonical, '^L([0-9]+)', 1) AS INT) AS lote,
               replace(highway, ' ', '') AS highway
        FROM {accident_rows}
        JOIN label_lookups
          ON lookup_name = 'concessionaire' AND raw_value = cod_concessionaria::VARCHAR
    )
    GROUP BY ALL
), lengths AS (
    SELECT lote, highway, sum(ifnull(extensao, 0)) AS length_km
    FROM {normalise_segments}
    WHERE administracao = 'AGENCIA'
    GROUP BY ALL
)
SELECT lote, highway, length_km, ifnull(n, 0) AS accidents, ifnull(dead, 0)::BIGINT AS deaths,
       if(length_km > 0, accidents / length_km, NULL) AS accidents_per_km,
       if(length_km > 0, deaths / length_km, NULL) AS deaths_per_km
FROM lengths FULL JOIN counts USING (lote, highway)
WHERE lote IS NOT NULL AND highway IS NOT NULL
