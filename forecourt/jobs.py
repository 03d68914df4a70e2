"""Registry of all jobs, keyed by name.

A job takes a SparkSession and the source table directory, and returns a DataFrame. Jobs that write
output also take a `target`; if it is omitted, they perform a dry run against a scratch dataset.
"""

from forecourt.analytics import currencies, markets, periods, taxes, trends
from forecourt.estimation import (
    clipping,
    forecast,
    imputation,
    levels,
    profiles,
    regimes,
    regressions,
    sampling,
    sketches,
)
from forecourt.feed import history, reliability, upsert
from forecourt.loads import archive, by_name, countries, editions, workbooks
from forecourt.models import graph
from forecourt.plans import build, catalog, preview, publish, restate, resume
from forecourt.quality import (
    anomalies,
    cells,
    consistency,
    conversion,
    coverage,
    declared,
    keys,
    ledger,
    pairing,
    repairs,
    stored,
)
from forecourt.sheets import audits, blocks, inference, ranges
from forecourt.streaming import (
    averages,
    long_prices,
    monitor,
    revisions,
    silences,
    submissions,
    workbook_loads,
)

_ALL_JOBS = (
    archive.load_archive_extract,
    archive.archive_load_rejects,
    by_name.load_source_by_name,
    countries.load_country_lookup,
    countries.merge_country_lookup,
    editions.workbook_edition_diff,
    workbooks.load_workbook_prices,
    workbooks.workbook_load_verdicts,
    audits.sheet_layout_audit,
    audits.mislabelled_blocks,
    audits.header_drift_report,
    blocks.block_sheet_rows,
    blocks.sheet_block_index,
    blocks.sheet_cells_long,
    inference.infer_sheet_layout,
    inference.inferred_sheet_rows,
    ranges.range_sheet_rows,
    graph.stage_archive_prices,
    graph.stage_recent_prices,
    graph.archive_prices_in_euros,
    graph.recent_prices_wide,
    graph.long_to_wide_prices,
    graph.harmonize_prices,
    build.build_long_prices,
    build.weekly_refresh,
    build.rebuild_from_files,
    catalog.publish_model_catalog,
    preview.preview_refresh,
    publish.publish_tested_prices,
    publish.export_yearly_csv,
    restate.incremental_long_prices,
    restate.backfill_long_prices,
    resume.resume_stopped_build,
    history.price_revision_history,
    history.prices_as_known_at,
    reliability.submission_reliability,
    upsert.upsert_price_updates,
    averages.stream_weekly_averages,
    long_prices.stream_long_prices,
    monitor.stream_arrival_monitor,
    revisions.stream_revision_alerts,
    silences.stream_silence_alerts,
    submissions.stream_latest_updates,
    submissions.stream_pair_tax_updates,
    workbook_loads.stream_workbook_loads,
    anomalies.stale_price_runs,
    anomalies.price_spike_flags,
    cells.unreadable_number_report,
    consistency.era_overlap_reconciliation,
    consistency.gross_formula_mismatches,
    consistency.currency_label_audit,
    conversion.euro_flag_audit,
    conversion.archive_rate_faults,
    coverage.country_freshness,
    coverage.reporting_gaps,
    declared.run_data_tests,
    declared.long_price_test_failures,
    keys.repeated_key_report,
    keys.unknown_country_codes,
    ledger.build_row_ledger,
    pairing.unmatched_tax_rows,
    pairing.tax_sheet_conflicts,
    repairs.repair_mistyped_prices,
    stored.check_stored_long_prices,
    currencies.weekly_currency_rates,
    currencies.national_currency_prices,
    markets.weekly_country_ranking,
    markets.weekly_price_dispersion,
    markets.chained_price_index,
    periods.latest_price_board,
    periods.period_average_prices,
    periods.seasonal_price_profile,
    taxes.archive_tax_breakdown,
    taxes.tax_change_events,
    taxes.tax_share_by_year,
    trends.weekly_price_changes,
    trends.rolling_price_statistics,
    trends.fill_weekly_calendar,
    trends.smoothed_price_trend,
    clipping.clipped_weekly_means,
    forecast.forecast_weekly_prices,
    imputation.impute_missing_net_prices,
    levels.country_price_levels,
    profiles.similar_price_countries,
    profiles.cluster_country_profiles,
    regimes.price_regime_breaks,
    regressions.implied_vat_and_excise,
    regressions.price_pass_through,
    sampling.audit_sample,
    sketches.approx_price_quantiles,
    sketches.approx_column_profile,
)
JOBS = {job.__name__: job for job in _ALL_JOBS}
