SELECT * FROM loaded_rates
