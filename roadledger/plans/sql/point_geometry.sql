SELECT concessionaria, id_mits, latitude, longitude,
       printf('SRID=4674;POINT(%.8f %.8f)', longitude + 0.0, latitude + 0.0) AS geometry
FROM {filter_valid_coordinates}
