WITH changes AS (
    SELECT * FROM submitted_values
    QUALIFY price IS DISTINCT FROM
            lag(price) OVER (PARTITION BY country_code, date, taxes, product ORDER BY received_at, update_id)
),
runs AS (
    SELECT country_code, date, taxes, product, (count(price) OVER received)::INTEGER AS version, price,
           update_id, received_at AS valid_from, lead(received_at) OVER received AS valid_to
    FROM changes
    WINDOW received AS (PARTITION BY country_code, date, taxes, product ORDER BY received_at, update_id)
)
SELECT *, valid_to IS NULL AS is_current FROM runs WHERE price IS NOT NULL
