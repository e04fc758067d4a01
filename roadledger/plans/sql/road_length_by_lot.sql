SELECT lote, rodovia, ifnull(sum(extensao), 0) AS extensao,
       printf('%02d_%s', lote, rodovia) AS id_extensao
FROM {filter_concession_segments}
WHERE lote IS NOT NULL AND rodovia IS NOT NULL
GROUP BY lote, rodovia
