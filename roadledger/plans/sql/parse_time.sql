SELECT * EXCLUDE (data_ocorrencia, data) FROM {parse_date_time}
