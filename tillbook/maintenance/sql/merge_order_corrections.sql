SELECT * FROM corrected_rows
