WITH unsited AS (
    SELECT cod_concessionaria, num_ocorrencia,
           @number(cod_latitude) AS latitude, @number(cod_longitude) AS longitude
    FROM road_occurrences
    WHERE cod_status = 'F' AND abs(latitude) <= 90 AND abs(longitude) <= 180
      AND (num_km IS NULL OR ifnull(nome_reduzido_rodovia, '') IN ('', 'SP000', 'FORA'))
), nearest AS (
    SELECT latitude, longitude, rodovia, km,
           2 * 6371 * asin(sqrt(least(1, abs(
               sin(radians(lat - latitude) / 2) ** 2
               + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(lon - longitude) / 2) ** 2
           )))) AS distance_km
    FROM (SELECT DISTINCT latitude, longitude FROM unsited) point, {posts} post
    WHERE distance_km <= 1
    QUALIFY rank() OVER (PARTITION BY latitude, longitude ORDER BY distance_km, rodovia, km) = 1
)
SELECT * FROM unsited LEFT JOIN nearest USING (latitude, longitude)
