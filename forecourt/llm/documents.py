"""Document keys and helpers for joining results onto documents with arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_RANK = 2**63 - 1

# Findings are keyed by id and text hash, so rows with a null or duplicate id still get their own results.
DOC_KEY = ["rank", "text_hash"]


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def key_columns() -> list[Column]:
    rank = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_RANK))
    return [rank.alias("rank"), F.xxhash64(text_or_empty()).alias("text_hash")]


def uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def unused_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `docs`."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def add_struct_fields(docs: DataFrame, struct_column: Column) -> DataFrame:
    """Add every field of a struct as a column."""
    temp_name = unused_column_name(docs, "record")
    with_struct = docs.withColumn(temp_name, struct_column)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def join_lookup(
    docs: DataFrame, lookup: DataFrame, on: dict[str, Column], **defaults: Column
) -> DataFrame:
    """Left join `lookup`, matching its key columns to the expressions in `on`, and add its non-key columns.

    The join is null-safe. Unmatched documents get the `defaults`, or null where no default is given.
    """
    value_columns = [name for name in lookup.columns if name not in on]
    left_aliases = {name: unused_column_name(docs, f"own_{name}") for name in on}
    right_aliases = {
        name: unused_column_name(docs, f"fact_{name}") for name in lookup.columns
    }
    keyed = docs.withColumns({left_aliases[name]: value for name, value in on.items()})
    join_conditions = [
        F.col(left_aliases[name]).eqNullSafe(F.col(right_aliases[name])) for name in on
    ]
    joined = keyed.join(
        lookup.withColumnsRenamed(right_aliases), join_conditions, "left"
    )
    values = {
        name: F.coalesce(right_aliases[name], defaults.get(name, F.lit(None)))
        for name in value_columns
    }
    return joined.withColumns(values).drop(
        *left_aliases.values(), *right_aliases.values()
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, **defaults: Column
) -> DataFrame:
    """Left join `findings`, which must have one row per `DOC_KEY`, onto the documents."""
    return join_lookup(docs, findings, dict(zip(DOC_KEY, key_columns())), **defaults)
