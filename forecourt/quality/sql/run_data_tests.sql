WITH cells AS (
    SELECT model, column_name, text
    FROM (
        SELECT 'stage_archive_prices' AS model, COLUMNS(*)::VARCHAR FROM stage_archive_prices
        UNION ALL BY NAME
        SELECT 'stage_recent_prices_' || if(taxes, 'with', 'wo') || '_taxes' AS model, COLUMNS(*)::VARCHAR
        FROM stage_recent_prices
        UNION ALL BY NAME
        SELECT 'archive_prices_in_euros' AS model, COLUMNS(*)::VARCHAR FROM archive_prices_in_euros
        UNION ALL BY NAME
        SELECT 'recent_prices_wide' AS model, COLUMNS(*)::VARCHAR FROM recent_prices_wide
        UNION ALL BY NAME
        SELECT 'build_long_prices' AS model, COLUMNS(*)::VARCHAR FROM long_prices
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (model))))
    WHERE text IS NULL OR text LIKE '-%'
),
declared (models, rule, columns) AS (
    VALUES
    (['stage_archive_prices', 'stage_recent_prices_with_taxes', 'stage_recent_prices_wo_taxes',
      'archive_prices_in_euros', 'recent_prices_wide', 'build_long_prices'],
     'not_null', ['date', 'country_code']),
    (['stage_archive_prices'], 'not_null', ['bulletin_number', 'price_in_euros']),
    (['build_long_prices'], 'not_null',
     ['country_name', 'product_name', 'price_units', 'currency_code', 'euro_exch_rate', 'price', 'taxes']),
    (['build_long_prices'], 'non_negative', ['euro_exch_rate', 'price']),
    (['stage_recent_prices_with_taxes', 'stage_recent_prices_wo_taxes'], 'non_negative_or_null',
     (SELECT ['exchange_rate'] || list(product) FROM products)),
    (['stage_archive_prices', 'archive_prices_in_euros'], 'non_negative_or_null',
     (SELECT ['exchange_rate'] || list(product || part)
      FROM (SELECT product, unnest(['_wo_taxes', '_with_taxes', '_vat', '_excise']) AS part FROM products)))
),
tests AS (
    SELECT model, unnest(columns) AS column_name, rule
    FROM (SELECT unnest(models) AS model, rule, columns FROM declared)
)
SELECT model, column_name, rule,
       count(cells.model) FILTER ((text IS NULL) = (rule = 'not_null')) AS failing_rows,
       if(rule = 'non_negative_or_null', 0, failing_rows) AS failing_as_declared,
       failing_as_declared = 0 AS passed
FROM tests LEFT JOIN cells USING (model, column_name)
GROUP BY model, column_name, rule
