WITH compared AS (
    SELECT cod_concessionaria, num_ocorrencia, highway, km, @clean(nome_municipio) AS reported,
           list(name) AS names
    FROM {accident_rows} accident
    JOIN (SELECT *, @clean(municipio) AS name FROM {normalise_segments}) segment USING (highway)
    WHERE km BETWEEN km_inicial AND km_final AND @says_something(name)
    GROUP BY ALL
)
SELECT reported, list_min(names) AS expected,
       count(DISTINCT (cod_concessionaria, num_ocorrencia)) AS accidents
FROM compared
WHERE @says_something(reported) AND NOT list_contains(names, reported)
GROUP BY ALL
