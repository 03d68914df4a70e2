SELECT * FROM long_prices
