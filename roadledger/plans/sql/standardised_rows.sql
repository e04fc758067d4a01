-- Curation before repeats are merged. The enclosing statement supplies the rows as "placed".
SELECT
       num_ocorrencia AS id_mits, @clean(id_extensao) AS id_extensao, data, hora, concessionaria,
       num_ocorr_concessionaria AS numero_ocorrencia, @clean(nome_reduzido_rodovia) AS rodovia, km,
       @clean(rodovia_km) AS rodovia_km, sentido, latitude, longitude, categoria, classe, subclasse,
       causa_provavel, COLUMNS('^vitima'), feridos,
       @clean(veiculos_envolvidos) AS veiculos_envolvidos,
       if(lacks_municipality, @clean(municipio), @clean(nome_municipio)) AS municipio,
       @clean(reg_adm_sp) AS regiao_administrativa, @clean(regional_der) AS regional_der,
       @clean(jurisdicao) AS jurisdicao, fator_externo, COLUMNS('^detalhe_nivel'),
       COLUMNS('^operacional_pos'), COLUMNS('^sequencia'), COLUMNS('^operacional_momento'),
       visibilidade, condicao_meteriologica, COLUMNS('^condicao_meteriologica_detalhe'), pavimento,
       COLUMNS('^interferencia'), polo_gerador, iluminacao, tipo_pista, tracado_pista, perfil_pista,
       caracteristica_lindeira, elemento_estradal, local_ocorrencia, COLUMNS('^local_nivel'),
       source_year, num_km, qtd_complemento
FROM (SELECT *, free_text.* FROM placed)
