SELECT update_id, product, country_code, date, taxes, received_at,
       lag(update_id) OVER received AS previous_update_id, lag(price) OVER received AS old_price,
       price AS new_price
FROM submitted_values
WHERE price > 0
WINDOW received AS (PARTITION BY country_code, date, taxes, product ORDER BY received_at, update_id)
QUALIFY 10 * abs(new_price - old_price) > old_price
