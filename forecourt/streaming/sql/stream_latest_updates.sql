SELECT country_code, date, taxes, update_id, received_at, updates,
       @number{exchange_rate} AS exchange_rate, @number{@product_columns{}} AS "\0"
FROM winning_updates
WHERE NOT withdrawn
