-- A CSV field cannot tell empty text from null.
SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END FROM {yearly_open_data}
