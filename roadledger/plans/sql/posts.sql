SELECT rodovia, km, lat, lon
FROM {markers}
WHERE rodovia IS NOT NULL AND km IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rodovia, km ORDER BY lat, lon) = 1
