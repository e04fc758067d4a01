-- The km markers, with NaN read as null.
SELECT * REPLACE (@nan_to_null(lat) AS lat, @nan_to_null(lon) AS lon)
FROM km_markers
