SELECT cod_concessionaria, num_ocorrencia, data_ocorrencia, hora_ocorrencia, num_km,
       qtd_complemento, cod_latitude, cod_longitude,
       concat_ws(
           '|',
           if(cod_concessionaria IS NULL OR num_ocorrencia IS NULL, 'key', NULL),
           if(@day(data_ocorrencia) IS NULL, 'date', NULL),
           if(@time(hora_ocorrencia) IS NULL, 'time', NULL),
           if(num_km IS NULL OR num_km < 0 OR qtd_complemento < 0, 'km', NULL),
           if(cod_latitude <> 'NÃO INFORMADO' AND @number(cod_latitude) IS NULL
              OR cod_longitude <> 'NÃO INFORMADO' AND @number(cod_longitude) IS NULL,
              'coordinate', NULL)
       ) AS reasons
FROM road_occurrences
WHERE reasons <> ''
