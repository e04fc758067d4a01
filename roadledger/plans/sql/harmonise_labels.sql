SELECT source_year, cod_concessionaria, num_ocorrencia, concessionaria, causa_provavel, sentido,
       local_ocorrencia, perfil_pista, condicao_meteriologica, visibilidade, classe, subclasse,
       iluminacao
FROM {described_accidents}
