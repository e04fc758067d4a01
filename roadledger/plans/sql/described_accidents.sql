-- Each extracted accident with every value that follows from its own row and the lookups.
WITH lookups AS (
    SELECT map(list(lookup_name || ':' || raw_value), list(canonical)) AS labels FROM label_lookups
)
SELECT accident.*,
       try_cast(ifnull(num_km, 0) || '.' || ifnull(qtd_complemento, 0) AS DOUBLE) AS km,
       CASE WHEN ifnull(qtd_complemento, 0) >= 0
            THEN (1000 * ifnull(num_km, 0)::BIGINT + ifnull(qtd_complemento, 0)) / 1000
       END AS metre_km,
       nome_reduzido_rodovia || ' KM ' || ifnull(num_km, 0) AS rodovia_km,
       substr(cod_concessionaria::VARCHAR, 2, 2) || '_' || nome_reduzido_rodovia AS id_extensao,
       @day(data_ocorrencia) AS data,
       @time(hora_ocorrencia) AS hora,
       @number(cod_latitude) AS reported_latitude,
       @number(cod_longitude) AS reported_longitude,
       ifnull(cod_latitude = 'NÃO INFORMADO', true) AS lacks_latitude,
       ifnull(cod_longitude = 'NÃO INFORMADO', true) AS lacks_longitude,
       ifnull(nome_municipio = 'NÃO INFORMADO', true) AS lacks_municipality,
       ifnull(labels['concessionaire:' || cod_concessionaria], cod_concessionaria::VARCHAR)
           AS concessionaria,
       ifnull(labels['cause:' || cod_causa_provavel], cod_causa_provavel::VARCHAR)
           AS causa_provavel,
       ifnull(labels['direction:' || @clean(cod_sentido_pista)], @clean(cod_sentido_pista))
           AS sentido,
       ifnull(labels['location:' || @clean(desc_local_ocorr_concessionaria)],
              @clean(desc_local_ocorr_concessionaria)) AS local_ocorrencia,
       ifnull(labels['road_profile:' || @clean(desc_perfil_pista)], @clean(desc_perfil_pista))
           AS perfil_pista,
       ifnull(labels['weather:' || @clean(desc_cond_meteorol_concessionaria)],
              @clean(desc_cond_meteorol_concessionaria)) AS condicao_meteriologica,
       ifnull(labels['visibility:' || @clean(desc_cond_visibil_concessionaria)],
              @clean(desc_cond_visibil_concessionaria)) AS visibilidade,
       ifnull(labels['class:' || @clean(desc_class_acid_concessionaria)],
              @clean(desc_class_acid_concessionaria)) AS classe,
       ifnull(labels['subclass:' || @clean(desc_tipo_acid_concessionaria)],
              @clean(desc_tipo_acid_concessionaria)) AS subclasse,
       CASE ind_iluminacao WHEN true THEN 'SIM' WHEN false THEN 'NÃO' ELSE 'NÃO INFORMADO' END
           AS iluminacao,
       struct_pack(
           fator_externo := @clean(desc_fator_externo),
           detalhe_nivel_1 := @clean(desc_detalhe_nivel1),
           detalhe_nivel_2 := @clean(desc_detalhe_nivel2),
           detalhe_nivel_3 := @clean(desc_detalhe_nivel3),
           detalhe_nivel_4 := @clean(desc_detalhe_nivel4),
           detalhe_nivel_5 := @clean(desc_detalhe_nivel5),
           detalhe_nivel_6 := @clean(desc_detalhe_nivel6),
           operacional_pos := @clean(desc_operacional_pos),
           operacional_pos_detalhe := @clean(desc_operacional_pos_detalhe),
           sequencia := @clean(desc_sequencia),
           sequencia_detalhe := @clean(desc_sequencia_detalhe),
           operacional_momento := @clean(desc_operacional_momento),
           operacional_momento_detalhe := @clean(desc_operacional_momento_detalhe),
           condicao_meteriologica_detalhe := @clean(desc_cond_meteorol_detalhe),
           condicao_meteriologica_detalhe_2 := @clean(desc_cond_meteorol_detalhe2),
           pavimento := @clean(desc_pavimento),
           interferencia := @clean(desc_interferencia),
           interferencia_detalhe := @clean(desc_interferencia_detalhe),
           polo_gerador := @clean(desc_polo_gerador),
           tipo_pista := @clean(desc_tipo_pista),
           tracado_pista := @clean(desc_tracado_pista),
           caracteristica_lindeira := @clean(desc_carac_lindeira),
           elemento_estradal := @clean(desc_elemento_estradal),
           local_nivel_1 := @clean(desc_local_nivel1),
           local_nivel_2 := @clean(desc_local_nivel2)
       ) AS free_text
FROM {extract_accidents} accident, lookups
