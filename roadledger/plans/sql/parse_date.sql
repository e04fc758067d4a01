SELECT * EXCLUDE (hora_ocorrencia, hora) FROM {parse_date_time}
