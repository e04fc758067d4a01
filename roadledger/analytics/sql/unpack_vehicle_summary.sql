SELECT source_year, regexp_extract(piece, '(?s)^(.*)=', 1) AS vehicle_type,
       sum(regexp_extract(piece, '[0-9]+$')::BIGINT)::BIGINT AS vehicles, count(*) AS mentions
FROM (SELECT source_year, unnest(split(veiculos_envolvidos, '|')) AS piece FROM {curate_accidents})
WHERE regexp_matches(piece, '=[0-9]{1,9}$')
GROUP BY ALL
