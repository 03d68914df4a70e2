WITH updates AS (SELECT *, count(*) AS copies FROM price_updates GROUP BY ALL),
unreadable AS (
    SELECT update_id, count(*) AS cells
    FROM (UNPIVOT updates ON exchange_rate, @product_columns{} INTO NAME field VALUE text)
    WHERE @number{text} IS NULL
    GROUP BY update_id
)
SELECT @utc_day{received_at} AS day, taxes, sum(copies)::BIGINT AS deliveries, count(*) AS updates,
       count(*) FILTER (withdrawn) AS withdrawals,
       count(*) FILTER (date IS NULL OR country_code IS NULL) AS keyless,
       count(*) FILTER (@utc_day{received_at} - date > 7) AS late,
       coalesce(sum(cells), 0)::BIGINT AS unreadable_cells, count(DISTINCT country_code) AS countries
FROM updates LEFT JOIN unreadable USING (update_id)
GROUP BY ALL
