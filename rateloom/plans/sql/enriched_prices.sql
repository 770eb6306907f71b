SELECT * FROM enriched_prices
