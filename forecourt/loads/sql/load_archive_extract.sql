SELECT file_id, row_no, try_cast(bulnum AS BIGINT) AS bulletin_number, country_id AS country_code,
       euro_ht AS euro_super_wo_taxes, euro_ttc AS euro_super_with_taxes,
       euro_tva AS euro_super_vat, euro_excise AS euro_super_excise,
       diesel_ht AS diesel_wo_taxes, diesel_ttc AS diesel_with_taxes,
       diesel_tva AS diesel_vat, diesel_excise AS diesel_excise,
       hgasoil_ht AS heating_gasoil_wo_taxes, hgasoil_ttc AS heating_gasoil_with_taxes,
       hgasoil_tva AS heating_gasoil_vat, hgasoil_excise AS heating_gasoil_excise,
       rfo_1_ht AS fueloil_sulfur_lt_1_wo_taxes, rfo_1_ttc AS fueloil_sulfur_lt_1_with_taxes,
       rfo_1_tva AS fueloil_sulfur_lt_1_vat, rfo_1_excise AS fueloil_sulfur_lt_1_excise,
       rfo_2_ht AS fueloil_sulfur_ht_1_wo_taxes, rfo_2_ttc AS fueloil_sulfur_ht_1_with_taxes,
       rfo_2_tva AS fueloil_sulfur_ht_1_vat, rfo_2_excise AS fueloil_sulfur_ht_1_excise,
       lpg_1_ht AS lpg_wo_taxes, lpg_1_ttc AS lpg_with_taxes,
       lpg_1_tva AS lpg_vat, lpg_1_excise AS lpg_excise,
       taux AS exchange_rate, @date_in{price_date} AS date,
       euro_price IS NOT DISTINCT FROM 'True' AS price_in_euros
FROM (SELECT file_id, row_no, @present{COLUMNS(* EXCLUDE (file_id, row_no))} AS "\0" FROM archive_rows)
WHERE file_id NOT IN (SELECT file_id FROM archive_load_rejects)
