WITH cells AS (
    SELECT date, country_code, country_name, product || if(taxes, '_with_taxes', '_wo_taxes') AS measure,
           max(price) AS price, count(DISTINCT price) AS rivals
    FROM long_prices JOIN products USING (product_name)
    WHERE country_code IS NOT NULL
    GROUP BY ALL
)
SELECT date, country_code, country_name,
       max(price) FILTER (measure = 'euro_super_with_taxes') AS euro_super_with_taxes,
       max(price) FILTER (measure = 'diesel_with_taxes') AS diesel_with_taxes,
       max(price) FILTER (measure = 'heating_gasoil_with_taxes') AS heating_gasoil_with_taxes,
       max(price) FILTER (measure = 'fueloil_sulfur_lt_1_with_taxes') AS fueloil_sulfur_lt_1_with_taxes,
       max(price) FILTER (measure = 'fueloil_sulfur_ht_1_with_taxes') AS fueloil_sulfur_ht_1_with_taxes,
       max(price) FILTER (measure = 'lpg_with_taxes') AS lpg_with_taxes,
       max(price) FILTER (measure = 'euro_super_wo_taxes') AS euro_super_wo_taxes,
       max(price) FILTER (measure = 'diesel_wo_taxes') AS diesel_wo_taxes,
       max(price) FILTER (measure = 'heating_gasoil_wo_taxes') AS heating_gasoil_wo_taxes,
       max(price) FILTER (measure = 'fueloil_sulfur_lt_1_wo_taxes') AS fueloil_sulfur_lt_1_wo_taxes,
       max(price) FILTER (measure = 'fueloil_sulfur_ht_1_wo_taxes') AS fueloil_sulfur_ht_1_wo_taxes,
       max(price) FILTER (measure = 'lpg_wo_taxes') AS lpg_wo_taxes,
       count(*)::INTEGER AS prices, max(rivals) > 1 AS ambiguous
FROM cells
GROUP BY ALL
