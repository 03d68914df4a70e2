-- Six rows per update. The price is null if there is none or the update is a withdrawal.
SELECT country_code, date, taxes, product, update_id, received_at, if(withdrawn, NULL, @number{text}) AS price
FROM keyed_updates UNPIVOT INCLUDE NULLS (text FOR product IN (@product_columns{}))
