SELECT * FROM accident_details WHERE cod_status = 'F'
