SELECT *, concat_ws(',',
    if(country_code IS NULL, 'country_code_not_null', NULL),
    if(country_name IS NULL, 'country_name_not_null', NULL),
    if(currency_code IS NULL, 'currency_code_not_null', NULL),
    if(date IS NULL, 'date_not_null', NULL),
    if(euro_exch_rate < 0, 'euro_exch_rate_non_negative', NULL),
    if(euro_exch_rate IS NULL, 'euro_exch_rate_not_null', NULL),
    if(price < 0, 'price_non_negative', NULL),
    if(price IS NULL, 'price_not_null', NULL),
    if(price_units IS NULL, 'price_units_not_null', NULL),
    if(product_name IS NULL, 'product_name_not_null', NULL),
    if(taxes IS NULL, 'taxes_not_null', NULL)) AS failed_tests
FROM long_prices
WHERE failed_tests <> ''
