SELECT bulletin_number, date, @number{exchange_rate} AS exchange_rate, price_in_euros, country_code,
       @number{COLUMNS('.*_(taxes|vat|excise)')} AS "\0"
FROM raw_prices_1994
