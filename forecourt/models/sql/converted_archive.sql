-- The old source in euros with absent gross prices computed, whatever the date.
SELECT * REPLACE (
    coalesce(euro_super_with_taxes,
             @taxed{euro_super_wo_taxes; euro_super_excise; euro_super_vat})
        AS euro_super_with_taxes,
    coalesce(diesel_with_taxes,
             @taxed{diesel_wo_taxes; diesel_excise; diesel_vat})
        AS diesel_with_taxes,
    coalesce(heating_gasoil_with_taxes,
             @taxed{heating_gasoil_wo_taxes; heating_gasoil_excise; heating_gasoil_vat})
        AS heating_gasoil_with_taxes,
    coalesce(fueloil_sulfur_lt_1_with_taxes,
             @taxed{fueloil_sulfur_lt_1_wo_taxes; fueloil_sulfur_lt_1_excise; fueloil_sulfur_lt_1_vat})
        AS fueloil_sulfur_lt_1_with_taxes,
    coalesce(fueloil_sulfur_ht_1_with_taxes,
             @taxed{fueloil_sulfur_ht_1_wo_taxes; fueloil_sulfur_ht_1_excise; fueloil_sulfur_ht_1_vat})
        AS fueloil_sulfur_ht_1_with_taxes,
    coalesce(lpg_with_taxes,
             @taxed{lpg_wo_taxes; lpg_excise; lpg_vat})
        AS lpg_with_taxes
)
FROM (
    SELECT date, country_code, @quotient{1; exchange_rate; 5} AS euro_rate, COLUMNS('.*_vat'),
           CASE WHEN price_in_euros THEN COLUMNS('.*_(taxes|excise)')
                ELSE @quotient{COLUMNS('.*_(taxes|excise)'); exchange_rate; 2} END AS "\0"
    FROM stage_archive_prices
    WHERE date IS NOT NULL AND exchange_rate IS DISTINCT FROM 0
)
