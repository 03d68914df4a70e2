"""Infer the table layout of any sheet from its content, without fixed offsets or patterns.

Rows are classified by content: `data` has numbers, a `heading` has several text cells, a `caption` has one.
The first of consecutive header-like rows starts a table, and the heading directly after it provides
the units. Captions belong to the table below them, and the shortest one is used as its label.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.expressions import evaluate_once, text_sql, string_array_sql
from forecourt.functions.text import SHEET_NULL_MARKERS, null_if_missing_sql
from forecourt.operators.groups import has_skewed_group
from forecourt.operators.ordered import (
    next_non_null,
    previous_non_null,
    scan,
    preceding_sum,
)
from forecourt.operators.parallel import repartition_for_compute, estimate_task_count
from forecourt.sheets.grid import IS_BLOCK_SHEET, SHEET_KEYS
from forecourt.sheets.headers import FIELDS, HeaderAlias, read_aliases
from forecourt.sheets.tables import TABLE_COLUMNS, read_tables
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import Sources

# The cell patterns match against a concatenated row, with a separator on both sides of every cell.
_SEPARATOR = "\x1f"
_DATE_CELL_PATTERN = (
    r"\x1f\s*+(?:\d{4}[-/.]\d\d?[-/.]\d\d?|\d\d?[-/.]\d\d?[-/.]\d{4})(?!\d)"
)
_NUMBER_CELL_PATTERN = r"\x1f\s*+[-+]?\d[\d.,]*+\s*+(?=\x1f)"
_WORD_PATTERN = r"\p{L}{3}"


def _alias_sql(header: str, aliases: list[HeaderAlias]) -> str:
    """Build SQL that maps a header to its column name (null if unknown), ignoring case, spacing and punctuation."""
    normalize_sql = r"regexp_replace(lower({}), r'[^\pL\d<>]', '')".format
    known_headers = ", ".join(
        normalize_sql(text_sql(alias.header)) for alias in aliases
    )
    columns = string_array_sql(alias.column_name for alias in aliases)
    return f"get({columns}, int(array_position(array({known_headers}), {normalize_sql(header)})) - 1)"


def classify_rows(grid: DataFrame, aliases: list[HeaderAlias]) -> DataFrame:
    """Assign a `kind` to each non-blank row. Cell contents are retained only for headings and captions."""
    line = F.expr(
        f"'{_SEPARATOR}' || array_join(cells, '{_SEPARATOR}', '') || '{_SEPARATOR}'"
    )
    date_offset = F.expr(f"regexp_instr(line, r'{_DATE_CELL_PATTERN}')")
    has_numbers = f"""if(date_at > 0, line RLIKE r'{_NUMBER_CELL_PATTERN}',
                                      regexp_count(line, r'{_NUMBER_CELL_PATTERN}') > 1)"""
    cleaned_cells = (
        f"transform(cells, text -> {null_if_missing_sql('text', SHEET_NULL_MARKERS)})"
    )
    row_kind = """CASE WHEN cells IS NULL OR date_at > 0 AND size(texts) = 1 THEN 'data'
                   WHEN date_at > 0 THEN 'note'
                   WHEN size(texts) > 1 THEN 'heading'
                   WHEN size(texts) = 1 THEN 'caption' END"""
    has_known_header = (
        f"exists(texts, text -> {_alias_sql('text', aliases)} IS NOT NULL)"
    )
    has_enough_text_cells = f"size(filter(array_distinct(texts), text -> text RLIKE r'{_WORD_PATTERN}')) >= 3"
    date_position = (
        f"date_at - length(replace(left(line, date_at), '{_SEPARATOR}')) - 1"
    )
    return (
        grid.filter("size(cells) > 0")
        .withColumn("line", line)
        .withColumn("date_at", date_offset)
        .withColumn(
            "cells", evaluate_once(F.expr(f"if({has_numbers}, NULL, {cleaned_cells})"))
        )
        .withColumn("texts", F.array_compact("cells"))
        .withColumn("kind", F.expr(row_kind))
        .filter("kind IS NOT NULL")
        .selectExpr(
            *SHEET_KEYS,
            "row_idx",
            "kind",
            f"if(kind = 'data' AND date_at > 0, {date_position}, NULL) AS date_position",
            "if(kind = 'heading', cells, NULL) AS cells",
            f"kind = 'heading' AND ({has_known_header} OR {has_enough_text_cells}) AS like_header",
            "if(kind = 'caption', texts[0], NULL) AS caption",
        )
    )


def find_tables(grid: DataFrame, aliases: list[HeaderAlias]) -> DataFrame:
    """Return one row per non-empty table with its label, row range, `headers` and `units`."""
    is_skewed = has_skewed_group(grid, SHEET_KEYS)
    num_tasks = estimate_task_count(grid)
    classified = classify_rows(grid, aliases)
    is_header_like = F.col("like_header")
    is_data = F.col("kind") == "data"
    flagged = scan(
        (
            classified
            if is_skewed
            else repartition_for_compute(classified, *SHEET_KEYS, at_least=num_tasks)
        ),
        SHEET_KEYS,
        ["row_idx"],
        hot=is_skewed,
        tasks=num_tasks,
        under_header=previous_non_null(is_header_like),
        over_header=next_non_null(F.when(is_header_like | is_data, is_header_like)),
    )
    is_header = is_header_like & ~F.col("under_header").eqNullSafe(True)
    rows = scan(
        flagged,
        SHEET_KEYS,
        ["row_idx"],
        hot=is_skewed,
        tasks=num_tasks,
        tables_before=preceding_sum(is_header),
    )

    is_table_caption = F.isnotnull("caption") & F.col("over_header").eqNullSafe(True)
    label_candidate = F.struct(F.length("caption"), -F.col("row_idx"), "caption")
    heading = F.struct("row_idx", "cells")
    is_units = F.col("under_header") & (F.col("kind") == "heading")
    data_row_idx = F.when(is_data, F.col("row_idx"))
    table_no = F.col("tables_before") + (is_header | is_table_caption).cast("int")
    return (
        rows.groupBy(*SHEET_KEYS, table_no.cast("int").alias("table_no"))
        .agg(
            F.min(F.when(is_table_caption, label_candidate))["caption"].alias("label"),
            F.min(F.when(is_header, heading)).alias("headers"),
            F.min(F.when(is_units, heading)).alias("units"),
            F.min(data_row_idx).alias("first_row"),
            F.max(data_row_idx).alias("last_row"),
            F.count(data_row_idx).alias("data_rows"),
            F.mode("date_position", deterministic=True).alias("date_position"),
        )
        .filter("headers IS NOT NULL AND data_rows > 0")
    )


def describe_columns(tables: DataFrame, aliases: list[HeaderAlias]) -> DataFrame:
    """Return one row per named table column, with its canonical name and match type (`matched`)."""
    header = F.col("header")
    is_date_column = F.col("position") == F.col("date_position")
    mapped_name = F.expr(_alias_sql("header", aliases))
    match_type = (
        F.when(header.isin([alias.header for alias in aliases]), "exactly")
        .when(mapped_name.isNotNull(), "by_spelling")
        .when(is_date_column, "by_content")
    )
    return (
        tables.select("*", F.posexplode("headers.cells").alias("position", "header"))
        .filter(header.isNotNull())
        .select(
            *SHEET_KEYS,
            "table_no",
            "label",
            F.col("headers.row_idx").alias("header_row"),
            F.col("units.row_idx").alias("units_row"),
            "first_row",
            "last_row",
            "data_rows",
            "position",
            header,
            F.get("units.cells", "position").alias("unit"),
            F.coalesce(mapped_name, F.when(is_date_column, "date")).alias(
                "column_name"
            ),
            match_type.alias("matched"),
        )
    )


def read_inferred_tables(columns: DataFrame, grid: DataFrame) -> DataFrame:
    """Read the rows of the tables described by `describe_columns`, using canonical column names.

    Rows of unlabelled tables are kept with a null country. When several headers map to one column,
    exact matches take precedence, then the leftmost.
    """
    sort_key = "struct(matched <> 'exactly' AS guessed, position)"
    positions = ", ".join(
        f"sort_array(collect_list(if(column_name = '{name}', {sort_key}, NULL))).position AS {field}"
        for name, field in FIELDS.items()
    )
    tables = columns.groupBy(*SHEET_KEYS, "label", "first_row", "last_row").agg(
        F.expr(f"struct({positions})")
    )
    return read_tables(materialize(tables.toDF(*TABLE_COLUMNS)), grid)


def infer_sheet_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer the tables, labels, headers and units of every sheet, even if its layout has changed."""
    sources = Sources(spark, source_dir)
    aliases = read_aliases(sources["header_aliases"])
    return describe_columns(find_tables(sources["sheet_rows"], aliases), aliases)


def inferred_sheet_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read block sheets using the inferred layout, to recover data that the fixed layout parses incorrectly.

    A spurious or missing label, late-reporting country, short gap or respelled header does not affect other tables.
    """
    sources = Sources(spark, source_dir)
    grid = sources["sheet_rows"].filter(IS_BLOCK_SHEET)
    aliases = read_aliases(sources["header_aliases"])
    return read_inferred_tables(
        describe_columns(find_tables(grid, aliases), aliases), grid
    )
