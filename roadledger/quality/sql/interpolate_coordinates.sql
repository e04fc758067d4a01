WITH unplaced AS (
    SELECT cod_concessionaria, num_ocorrencia, highway,
           num_km + if(qtd_complemento BETWEEN 0 AND 999, qtd_complemento, 0) / 1000 AS position_km
    FROM {incidents}
    WHERE num_km IS NOT NULL AND NOT has_point
), flanked AS (
    SELECT *,
           (SELECT max(km) FROM {posts} WHERE rodovia = highway AND km <= position_km) AS from_km,
           (SELECT min(km) FROM {posts} WHERE rodovia = highway AND km >= position_km) AS to_km
    FROM unplaced
), weighted AS (
    SELECT *, CASE WHEN from_km = to_km THEN 0
                   WHEN to_km::BIGINT - from_km <= 10
                       THEN (position_km - from_km) / (to_km - from_km)
              END AS share
    FROM flanked
)
SELECT weighted.* EXCLUDE (share),
       behind.lat + (ahead.lat - behind.lat) * share AS latitude,
       behind.lon + (ahead.lon - behind.lon) * share AS longitude
FROM weighted
LEFT JOIN {posts} behind ON behind.rodovia = highway AND behind.km = from_km
LEFT JOIN {posts} ahead ON ahead.rodovia = highway AND ahead.km = to_km
