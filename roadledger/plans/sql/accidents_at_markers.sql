SELECT accident.*, lat, lon,
       if(lacks_latitude, lat, reported_latitude) AS latitude,
       if(lacks_longitude, lon, reported_longitude) AS longitude
FROM {described_accidents} accident
LEFT JOIN {markers} marker ON rodovia = nome_reduzido_rodovia AND marker.km = num_km
