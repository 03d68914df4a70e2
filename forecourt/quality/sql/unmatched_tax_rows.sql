SELECT taxes, country_code, date,
       CASE WHEN date IS NULL THEN 'null_date'
            WHEN EXISTS (SELECT 1 FROM recent_texts AS other
                         WHERE other.taxes <> own.taxes AND other.country_code = own.country_code)
            THEN 'date_absent'
            ELSE 'country_absent' END AS reason,
       list_count([*@product_columns{}])::INTEGER AS prices_lost
FROM stage_recent_prices AS own
WHERE NOT EXISTS (SELECT 1 FROM recent_texts AS other
                  WHERE other.taxes <> own.taxes AND other.country_code = own.country_code
                    AND other.date = own.date)
