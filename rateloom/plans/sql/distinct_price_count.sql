SELECT count(*) AS row_count FROM combined_prices
