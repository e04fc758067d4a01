SELECT cod_concessionaria, count(*) AS revisions, quantile_cont(days, 0.5) AS median_days,
       quantile_cont(days, 0.95) AS p95_days, max(days)::INT AS most_days
FROM (SELECT DISTINCT *, revised_at::DATE - @day(data_ocorrencia) AS days FROM occurrence_revisions)
WHERE cod_concessionaria IS NOT NULL AND num_ocorrencia IS NOT NULL AND days IS NOT NULL
GROUP BY ALL
