WITH opening AS (
    SELECT country_code, date, taxes, product, received_at AS first_at, price AS first_price
    FROM submitted_values
    WHERE update_id IN (SELECT update_id FROM keyed_updates WHERE NOT withdrawn)
    QUALIFY row_number() OVER (PARTITION BY country_code, date, taxes, product
                               ORDER BY received_at, update_id) = 1
),
closing AS (
    SELECT country_code, date, taxes, product, received_at AS final_at, if(price > 0, price, NULL) AS final_price
    FROM submitted_values
    QUALIFY row_number() OVER (PARTITION BY country_code, date, taxes, product
                               ORDER BY received_at DESC, update_id DESC) = 1
),
compared AS (
    SELECT *, if(final_price <> first_price, ln(final_price::DOUBLE / first_price::DOUBLE), NULL) AS revision
    FROM opening JOIN closing USING (country_code, date, taxes, product)
    WHERE first_price > 0
)
SELECT country_code, taxes, product, count(*) AS submitted, count(revision) AS revised,
       count(*) - count(final_price) AS retracted, avg(revision) AS bias, avg(abs(revision)) AS mean_revision,
       (max(epoch_us(final_at) - epoch_us(first_at)) FILTER (revision IS NOT NULL) // 86400000000)::INTEGER
           AS longest_wait_days
FROM compared
GROUP BY ALL
