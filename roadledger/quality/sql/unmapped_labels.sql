WITH typed AS (
    SELECT cod_status, cod_concessionaria, cod_concessionaria::VARCHAR AS concessionaire,
           cod_sentido_pista AS direction, desc_local_ocorr_concessionaria AS location,
           desc_perfil_pista AS road_profile
    FROM road_occurrences
    UNION ALL BY NAME
    SELECT cod_status, cod_concessionaria, cod_causa_provavel::VARCHAR AS cause,
           desc_cond_meteorol_concessionaria AS weather,
           desc_cond_visibil_concessionaria AS visibility,
           desc_class_acid_concessionaria AS class, desc_tipo_acid_concessionaria AS subclass
    FROM accident_details
    UNION ALL BY NAME
    SELECT cod_status, cod_concessionaria, desc_grupo_veic_concessionaria AS vehicle
    FROM accident_vehicles
    UNION ALL BY NAME
    SELECT cod_status, cod_concessionaria, cod_situacao::VARCHAR AS victim FROM accident_victims
), used AS (
    SELECT lookup_name, @label(content) AS unmapped_value, count(*) AS uses,
           count(DISTINCT cod_concessionaria) AS concessionaires
    FROM typed
    UNPIVOT (content FOR lookup_name IN (COLUMNS(* EXCLUDE (cod_status, cod_concessionaria))))
    WHERE cod_status = 'F'
    GROUP BY ALL
)
SELECT *
FROM used
WHERE @says_something(unmapped_value) AND NOT EXISTS (
    SELECT 1 FROM label_lookups entry
    WHERE entry.lookup_name = used.lookup_name AND unmapped_value IN (raw_value, canonical)
)
