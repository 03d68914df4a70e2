WITH counts AS (
    SELECT count(*) AS old_raw, count(*) - count(date) AS old_no_date,
           count(*) FILTER (year(date) >= 2005) AS old_after_cutoff,
           count(*) FILTER (year(date) < 2005 AND exchange_rate = 0) AS old_zero_rate,
           (SELECT count(*) FROM archive_prices_in_euros) AS old_kept,
           (SELECT count(*) FROM raw_prices_2005_with_taxes) AS recent_with_raw,
           (SELECT count(*) FROM raw_prices_2005_wo_taxes) AS recent_wo_raw,
           (SELECT count(*) FROM recent_prices_wide) AS recent_pairs,
           (SELECT count(*) FROM (UNPIVOT archive_prices_in_euros ON COLUMNS('_taxes$'))) AS old_prices,
           (SELECT count(*) FROM (UNPIVOT recent_prices_wide ON COLUMNS('_taxes$'))) AS recent_prices,
           (SELECT count(*) FROM long_prices) AS long_rows
    FROM stage_archive_prices
)
UNPIVOT (SELECT *, old_prices + recent_prices - long_rows AS duplicates_removed FROM counts)
ON COLUMNS(*) INTO NAME stage VALUE row_count
