WITH moments AS (SELECT DISTINCT last_day(@utc_day{received_at}) + 1 AS as_of FROM keyed_updates),
known AS (
    SELECT * FROM moments JOIN keyed_updates ON @utc_day{received_at} < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, country_code, taxes, date
                               ORDER BY received_at DESC, update_id DESC) = 1
)
SELECT as_of, country_code, taxes, date, update_id, @number{exchange_rate} AS exchange_rate,
       @number{@product_columns{}} AS "\0"
FROM known
WHERE NOT withdrawn
QUALIFY date = max(date) OVER (PARTITION BY as_of, country_code, taxes)
