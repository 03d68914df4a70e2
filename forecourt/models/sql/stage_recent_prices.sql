SELECT taxes, country_code, date, @number{exchange_rate} AS exchange_rate,
       @number{@product_columns{}} AS "\0"
FROM recent_texts
