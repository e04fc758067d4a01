SELECT *
FROM road_occurrences
WHERE ind_relatorio_concessionaria = 1
  AND ifnull(ind_fora_concessao, 0) = 0 AND ifnull(ind_nao_localizado, 0) = 0
