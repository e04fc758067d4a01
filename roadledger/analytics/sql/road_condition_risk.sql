WITH counts AS (
    SELECT factor, factor_value, count(*) AS acidentes,
           count(*) FILTER (vitima_fatal > 0) AS fatal_accidents
    FROM {curate_accidents}
    UNPIVOT (
        factor_value
        FOR factor IN (pavimento, tipo_pista, tracado_pista, perfil_pista, local_ocorrencia)
    )
    WHERE @says_something(factor_value)
    GROUP BY ALL
)
SELECT *, fatal_accidents / acidentes AS fatal_share,
       fatal_share / (nullif(sum(fatal_accidents) OVER rest, 0) / sum(acidentes) OVER rest)
           AS relative_risk
FROM counts
WINDOW rest AS (
    PARTITION BY factor ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
