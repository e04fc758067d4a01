-- The in-scope occurrence rows, with what their raw columns mean.
SELECT *,
       day + @time(hora_ocorrencia)::TIME AS moment,
       ifnull(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS has_point
FROM (
    SELECT *,
           nome_reduzido_rodovia AS highway,
           try_cast(ifnull(num_km, 0) || '.' || ifnull(qtd_complemento, 0) AS DOUBLE) AS km,
           @day(data_ocorrencia) AS day,
           @number(cod_latitude) AS latitude,
           @number(cod_longitude) AS longitude
    FROM {filter_in_scope}
    WHERE cod_status = 'F' AND nome_reduzido_rodovia NOT IN ('SP000', 'FORA')
)
