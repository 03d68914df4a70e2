SELECT *, count(*) OVER (PARTITION BY country_code, date, taxes) AS updates
FROM keyed_updates
QUALIFY row_number() OVER (PARTITION BY country_code, date, taxes
                           ORDER BY received_at DESC, update_id DESC) = 1
