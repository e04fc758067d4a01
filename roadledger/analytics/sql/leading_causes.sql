WITH counts AS (
    SELECT cod_concessionaria, ifnull(canonical, cod_causa_provavel::VARCHAR) AS cause,
           count(DISTINCT num_ocorrencia) AS accidents
    FROM {final_details} detail
    JOIN {accidents} accident USING (cod_concessionaria, num_ocorrencia)
    LEFT JOIN label_lookups ON lookup_name = 'cause' AND raw_value = cod_causa_provavel::VARCHAR
    WHERE cause <> 'NÃO INFORMADO'
    GROUP BY ALL
), ranked AS (
    SELECT cod_concessionaria, (row_number() OVER in_order)::INT AS rank_no, cause, accidents,
           sum(accidents) OVER in_order / sum(accidents) OVER (PARTITION BY cod_concessionaria)
               AS running_share
    FROM counts
    WINDOW in_order AS (PARTITION BY cod_concessionaria ORDER BY accidents DESC, cause)
)
SELECT *
FROM ranked
QUALIFY rank_no <= min(rank_no) FILTER (running_share >= 0.8) OVER (PARTITION BY cod_concessionaria)
