"""Inactivity alerts for countries that stop sending updates.

Updates are sessionized by country, and only the activity spans are stored: the first and last
`received_at` of each period with no inactivity gap. A late row can extend a span, start a new one
or merge two. Alerts are derived from the gaps between spans.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.functions.dates import MICROS_PER_DAY, utc_day
from forecourt.sources.dataset import Dataset, TableVersion
from forecourt.streaming.runner import sync_from_updates

ALERTS_TABLE = "silence_alerts"
SPANS_TABLE = "activity_spans"
INACTIVITY_THRESHOLD_DAYS = 10


def _span_window() -> WindowSpec:
    return Window.partitionBy("country_code").orderBy("first_seen")


def _micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def _select_receipt_times(updates: DataFrame) -> DataFrame:
    return updates.select("country_code", "received_at")


def build_daily_spans(updates: DataFrame) -> DataFrame:
    """Build one span per country and day to bound the row count. An inactivity gap cannot fit within a day."""
    daily_groups = updates.groupBy("country_code", utc_day("received_at").alias("day"))
    return daily_groups.agg(
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    ).drop("day")


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each country's spans unless the gap between them exceeds the inactivity threshold."""
    previous_end = F.max("last_seen").over(
        _span_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = (
        _micros_between(previous_end, "first_seen")
        > INACTIVITY_THRESHOLD_DAYS * MICROS_PER_DAY
    )
    return (
        spans_df.withColumn("resumes", is_new_span)
        .withColumn("span", F.count_if("resumes").over(_span_window()))
        .groupBy("country_code", "span")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .drop("span")
    )


def find_inactivity_gaps(spans_df: DataFrame) -> DataFrame:
    """Find inactivity gaps between merged spans, and from the last span to the feed's latest `received_at`."""
    gap_end = F.coalesce("resumed_at", spans_df.agg(F.max("last_seen")).scalar())
    return (
        spans_df.filter("country_code IS NOT NULL")
        .withColumn("resumed_at", F.lead("first_seen").over(_span_window()))
        .withColumn("micros", _micros_between("last_seen", gap_end))
        .filter(F.col("micros") > INACTIVITY_THRESHOLD_DAYS * MICROS_PER_DAY)
        .selectExpr(
            "country_code",
            "last_seen AS silent_since",
            "resumed_at",
            f"int(micros div {MICROS_PER_DAY}) AS silent_days",
        )
    )


def stage_silences(batch: DataFrame, dataset: Dataset) -> dict[str, TableVersion]:
    """Stage a full rewrite of both tables, since any batch can advance the end time of all open gaps."""
    spans_df = build_daily_spans(batch)
    if SPANS_TABLE in dataset:
        spans_df = spans_df.unionByName(dataset[SPANS_TABLE])
    spans_version = dataset.stage(SPANS_TABLE, merge_spans(spans_df))
    return {
        SPANS_TABLE: spans_version,
        ALERTS_TABLE: dataset.stage(
            ALERTS_TABLE, find_inactivity_gaps(dataset.read(spans_version))
        ),
    }


def stream_silence_alerts(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Detect when a country has sent no updates for more than ten days, and when it resumes."""
    return sync_from_updates(
        spark, source_dir, target, ALERTS_TABLE, _select_receipt_times, stage_silences
    )
