-- One row per staged row of the old source and product.
SELECT *
FROM stage_archive_prices UNPIVOT INCLUDE NULLS ((net, gross, vat, excise) FOR product IN (
    (euro_super_wo_taxes, euro_super_with_taxes,
     euro_super_vat, euro_super_excise) AS 'euro_super',
    (diesel_wo_taxes, diesel_with_taxes,
     diesel_vat, diesel_excise) AS 'diesel',
    (heating_gasoil_wo_taxes, heating_gasoil_with_taxes,
     heating_gasoil_vat, heating_gasoil_excise) AS 'heating_gasoil',
    (fueloil_sulfur_lt_1_wo_taxes, fueloil_sulfur_lt_1_with_taxes,
     fueloil_sulfur_lt_1_vat, fueloil_sulfur_lt_1_excise) AS 'fueloil_sulfur_lt_1',
    (fueloil_sulfur_ht_1_wo_taxes, fueloil_sulfur_ht_1_with_taxes,
     fueloil_sulfur_ht_1_vat, fueloil_sulfur_ht_1_excise) AS 'fueloil_sulfur_ht_1',
    (lpg_wo_taxes, lpg_with_taxes,
     lpg_vat, lpg_excise) AS 'lpg'
))
