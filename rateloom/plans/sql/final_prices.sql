SELECT * FROM final_prices
