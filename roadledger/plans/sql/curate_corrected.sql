WITH accident AS (
    SELECT *, row_number() OVER () AS row_id,
           if(regexp_full_match(@strip(hora_ocorrencia), '[0-9]{1,5}'),
              lpad(@strip(hora_ocorrencia), 6, '0'), hora_ocorrencia) AS padded_time
    FROM {described_accidents}
), vehicles AS (
    SELECT cod_concessionaria, num_ocorrencia,
           string_agg(vehicle_type || '=' || vehicles, '|' ORDER BY vehicle_type)
               AS veiculos_envolvidos
    FROM {count_vehicles_by_type}
    GROUP BY ALL
), victims AS (
    SELECT cod_concessionaria, num_ocorrencia, histogram(severity) AS counts
    FROM {recode_victim}
    GROUP BY ALL
), placed AS (
    SELECT accident.* REPLACE (
               metre_km AS km,
               @time(padded_time) AS hora,
               substr(concessionaria, 2, 2) || '_' || replace(nome_reduzido_rodovia, ' ', '')
                   AS id_extensao
           ),
           if(lacks_latitude, lat, reported_latitude) AS latitude,
           if(lacks_longitude, lon, reported_longitude) AS longitude,
           municipio, reg_adm_sp, regional_der, jurisdicao, veiculos_envolvidos,
           ifnull(counts['ILESA'], 0)::BIGINT AS vitima_ilesa,
           ifnull(counts['LEVE'], 0)::BIGINT AS vitima_leve,
           ifnull(counts['MODERADA'], 0)::BIGINT AS vitima_moderada,
           ifnull(counts['GRAVE'], 0)::BIGINT AS vitima_grave,
           ifnull(counts['FATAL'], 0)::BIGINT AS vitima_fatal,
           ifnull(counts['SEMINFO'], 0)::BIGINT AS vitimas_sem_info,
           vitima_leve + vitima_moderada + vitima_grave AS feridos,
           CASE WHEN vitima_fatal > 0 THEN 'ACIDENTE FATAL'
                WHEN feridos > 0 THEN 'ACIDENTE COM FERIDOS'
                ELSE 'ACIDENTE SEM VITIMAS' END AS categoria
    FROM accident
    LEFT JOIN vehicles USING (cod_concessionaria, num_ocorrencia)
    LEFT JOIN victims USING (cod_concessionaria, num_ocorrencia)
    LEFT JOIN {markers} marker ON marker.rodovia = nome_reduzido_rodovia AND marker.km = num_km
    LEFT JOIN {normalise_segments} segment
      ON highway = nome_reduzido_rodovia AND metre_km BETWEEN km_inicial AND km_final
    QUALIFY row_number() OVER (
        PARTITION BY row_id
        ORDER BY lat, lon, km_inicial, km_final, municipio, jurisdicao, regional_der, reg_adm_sp
    ) = 1
)
SELECT * FROM {published_rows}
