SELECT source_year, cod_concessionaria, num_ocorrencia,
       cod_causa_provavel::VARCHAR AS typed, causa_provavel AS label
FROM {described_accidents}
