"""Load the country lookup and upsert manually maintained CSV files into it."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.groups import get_latest_records
from forecourt.sources.dataset import Dataset, open_target
from forecourt.sources.progress import ALL_STALE_KEY
from forecourt.sources.tables import COUNTRIES, SCHEMAS, SourceError, Sources

VALID_LINES = "country_file_entries"
REJECTED_LINES = "rejected_country_lines"

_LINE_KEY = ["file_id", "line_no"]
_COLUMNS = list(SCHEMAS[COUNTRIES])
_VALUE_COLUMNS = _COLUMNS[1:]
# Spark's CSV reader silently repairs malformed quoting, so parse lines with a strict regex instead.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = "^" + ",".join([_FIELD_PATTERN] * len(_COLUMNS)) + r"\z"

_log = logging.getLogger(__name__)


def _extract_field(group_index: int) -> Column:
    text = F.regexp_extract("line", _RECORD_PATTERN, group_index)
    return F.replace(F.regexp_replace(text, r'^"|"\z', ""), F.lit('""'), F.lit('"'))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse CSV lines into typed columns with a `valid` flag, skipping headers and blank lines."""
    records_df = lines_df.filter("line_no <> 1 AND line <> ''").select(
        *_LINE_KEY,
        "line",
        *[_extract_field(index).alias(name) for index, name in enumerate(_COLUMNS, 1)],
    )
    has_required_fields = F.expr(
        "country_code <> '' AND country_name <> '' AND currency_code <> ''"
    )
    return records_df.select(
        *_LINE_KEY,
        "line",
        *[
            F.col(name).try_cast(data_type).alias(name)
            for name, data_type in SCHEMAS[COUNTRIES].items()
        ],
        (has_required_fields & F.col("euro_year").rlike(r"^\d{0,4}\z")).alias("valid"),
    )


def merge_entries(lookup_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Upsert the latest entry per country code into the lookup, recording the outcome in `change`."""
    existing_df = lookup_df.select(
        "country_code", F.struct(*_VALUE_COLUMNS).alias("listed")
    )
    updates_df = get_latest_records(entries_df, ["country_code"], _LINE_KEY).select(
        "country_code", F.struct(*_VALUE_COLUMNS).alias("edited")
    )
    change_type = (
        F.when(F.isnull("listed"), "inserted")
        .when(
            F.isnull("edited") | F.col("edited").eqNullSafe(F.col("listed")),
            "unchanged",
        )
        .otherwise("updated")
    )
    merged_values = F.coalesce("edited", "listed")
    return existing_df.join(updates_df, "country_code", "full").select(
        "country_code",
        *[merged_values[name].alias(name) for name in _VALUE_COLUMNS],
        change_type.alias("change"),
    )


def load_lines(lines_df: DataFrame, dataset: Dataset) -> None:
    """Overwrite the valid and rejected line tables in a single pass over the files."""
    route_sql = f"if(valid, '{VALID_LINES}', '{REJECTED_LINES}')"
    columns_by_table = {
        VALID_LINES: [*_LINE_KEY, *_COLUMNS],
        REJECTED_LINES: [*_LINE_KEY, "line"],
    }
    dataset.commit(
        dataset.stage_routed(parse_lines(lines_df), route_sql, columns_by_table)
    )
    if rejected_count := dataset[REJECTED_LINES].count():
        _log.warning(
            "Rejected %d lookup lines; see table %s.", rejected_count, REJECTED_LINES
        )


def merge_lookup(
    lookup_df: DataFrame, lines_df: DataFrame, dataset: Dataset
) -> DataFrame:
    """Upsert the CSV entries into the lookup and write it, quarantining rejected lines."""
    load_lines(lines_df, dataset)
    staged_lookup = dataset.stage(
        COUNTRIES, merge_entries(lookup_df, dataset[VALID_LINES])
    )
    dataset.commit({COUNTRIES: staged_lookup}, {ALL_STALE_KEY: True})
    return dataset[COUNTRIES]


def require_non_empty_lookup(lookup_df: DataFrame) -> None:
    """Raise on an empty lookup, which would null every country and deduplicate equal prices across countries."""
    if lookup_df.isEmpty():
        raise SourceError(
            f"The lookup {COUNTRIES} is empty; land or merge the country files first."
        )


def build_corrected_lookup(lookup_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the lookup with the valid CSV entries upserted, without writing anything."""
    return merge_entries(
        lookup_df, parse_lines(lines_df).filter("valid").select(*_LINE_KEY, *_COLUMNS)
    )


def load_country_lookup(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load the country CSV files into a typed table, quarantining invalid lines."""
    dataset = open_target(spark, target)
    load_lines(Sources(spark, source_dir)["country_file_lines"], dataset)
    return dataset[VALID_LINES]


def merge_country_lookup(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the country CSV files into the source lookup and write it with each entry's `change` type."""
    sources = Sources(spark, source_dir)
    return merge_lookup(
        sources[COUNTRIES], sources["country_file_lines"], open_target(spark, target)
    )
