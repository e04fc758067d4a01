SELECT lote, rodovia, printf('%02d_%s', lote, rodovia) AS id_extensao FROM road_segments
