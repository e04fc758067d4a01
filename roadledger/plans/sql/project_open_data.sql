SELECT * EXCLUDE (source_year) FROM {yearly_open_data}
