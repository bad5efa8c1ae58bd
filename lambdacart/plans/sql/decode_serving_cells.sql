SELECT * FROM cells_rows
