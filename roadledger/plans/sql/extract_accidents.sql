SELECT data_ocorrencia // 10000 AS source_year,
       detail.* EXCLUDE (cod_status),
       occurrence.* EXCLUDE (
           cod_concessionaria, num_ocorrencia, cod_status,
           ind_relatorio_concessionaria, ind_fora_concessao, ind_nao_localizado
       )
FROM {final_details} detail
JOIN {filter_in_scope} occurrence USING (cod_concessionaria, num_ocorrencia)
WHERE occurrence.cod_status = 'F' AND nome_reduzido_rodovia NOT IN ('SP000', 'FORA')
  AND data_ocorrencia BETWEEN 20200101 AND 20261116
  AND data_ocorrencia % 10000 BETWEEN 101 AND 1231
