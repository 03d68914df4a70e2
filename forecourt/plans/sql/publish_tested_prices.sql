SELECT * FROM long_prices WHERE COLUMNS(*) IS NOT NULL AND euro_exch_rate >= 0 AND price >= 0
