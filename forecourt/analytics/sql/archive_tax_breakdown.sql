WITH converted AS (
    SELECT date, country_code, product, vat,
           CASE WHEN price_in_euros THEN COLUMNS('^(net|gross|excise)$')
                ELSE @quotient{COLUMNS('^(net|gross|excise)$'); exchange_rate; 2} END AS "\0"
    FROM archive_measures
    WHERE year(date) < 2005 AND exchange_rate IS DISTINCT FROM 0
)
SELECT date, country_code, product, net AS net_price, excise, vat AS vat_percent,
       coalesce(gross, @taxed{net; excise; vat}) AS gross_price, gross IS NULL AS gross_imputed,
       gross_price - net AS tax_amount, gross_price - net - excise AS vat_amount
FROM converted
WHERE gross_price IS NOT NULL
