SELECT * FROM loaded_tins
