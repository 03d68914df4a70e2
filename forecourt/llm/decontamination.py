"""Detect benchmark items in documents, either verbatim or with substituted numbers, names and units."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    to_list_array,
    list_offsets,
    parent_indices,
    rabin_karp,
    concat_ranges,
    window_starts,
)
from forecourt.llm.bit_filter import build_bloom_filter
from forecourt.llm.documents import (
    DOC_KEY,
    key_columns,
    unused_column_name,
    join_findings,
)
from forecourt.llm.templates import LITERAL, NAME, NUMBER, TemplateTokenizer, Tokens
from forecourt.llm.texts import decode_texts, iter_slices
from forecourt.operators.groups import join_group_stats
from forecourt.sources.scratch import materialize

# Shorter sequences often occur by chance, so an item below this length must match an entire document.
_MIN_WINDOW_TOKENS = 5
# A template with fewer literals, such as "1, 2, 3 and 4", would match any numeric table or list of names.
_MIN_LITERALS = 2
_WINDOW_SCHEMA = "hash long, is_template boolean, position long, kinds array<tinyint>, values array<long>, ties array<int>"


def _iter_spans(
    tokens: Tokens, widths: Sequence[int], whole_below: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (rows, starts, widths) for sliding windows and for whole texts under `whole_below` tokens."""
    for width in widths:
        starts, rows = window_starts(tokens.sizes, width)
        yield rows, starts, np.full(len(rows), width)
    short_rows = np.flatnonzero((tokens.sizes > 0) & (tokens.sizes < whole_below))
    yield short_rows, list_offsets(tokens.sizes)[short_rows], tokens.sizes[short_rows]


def _count_literals(
    tokens: Tokens, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    prefix_counts = list_offsets(tokens.kinds == LITERAL)
    return prefix_counts[starts + sizes] - prefix_counts[starts]


def _iter_item_spans(window: int, tokens: Tokens) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the spans used to match benchmark items.

    A window that is mostly slots is not selective enough, so it is extended to contain `window` / 2
    literals. An item that has only such windows is also emitted as a single span.
    """
    is_slot_heavy = np.ones(len(tokens.sizes), bool)
    for rows, starts, sizes in _iter_spans(tokens, [window], whole_below=window):
        has_enough_literals = 2 * _count_literals(tokens, starts, sizes) >= sizes
        is_slot_heavy[rows[has_enough_literals]] = False
        yield rows[has_enough_literals], starts[has_enough_literals], sizes[
            has_enough_literals
        ]

    rows = parent_indices(tokens.sizes)
    literal_indices = np.flatnonzero(tokens.kinds == LITERAL)
    last_indices = literal_indices[(window - 1) // 2 :]
    starts = literal_indices[: len(last_indices)]
    is_extended = (last_indices - starts >= window) & (
        rows[starts] == rows[last_indices]
    )
    yield rows[starts[is_extended]], starts[is_extended], (last_indices - starts + 1)[
        is_extended
    ]

    starts = list_offsets(tokens.sizes)[:-1]
    whole_item_rows = np.flatnonzero(
        is_slot_heavy & (_count_literals(tokens, starts, tokens.sizes) >= _MIN_LITERALS)
    )
    yield whole_item_rows, starts[whole_item_rows], tokens.sizes[whole_item_rows]


def _iter_document_spans(
    window: int, widths: Sequence[int], tokens: Tokens
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the document spans that could match item spans of the given `widths`."""
    yield from _iter_spans(
        tokens, [width for width in widths if width <= window], _MIN_WINDOW_TOKENS
    )
    if extended_widths := [width for width in widths if width > window]:
        # Every extended span starts with a slot-heavy window, and those are rare in prose.
        starts, rows = window_starts(tokens.sizes, window)
        is_slot_heavy = 2 * _count_literals(tokens, starts, window) < window
        starts = starts[is_slot_heavy]
        rows = rows[is_slot_heavy]
        remaining_tokens = list_offsets(tokens.sizes)[rows + 1] - starts
        for width in extended_widths:
            if len(valid_indices := np.flatnonzero(remaining_tokens >= width)):
                yield rows[valid_indices], starts[valid_indices], np.full(
                    len(valid_indices), width
                )


def _extract_windows(
    texts: DataFrame,
    span_fn: Callable[[Tokens], Iterator[tuple[np.ndarray, ...]]],
    hash_filter: Callable[[np.ndarray], np.ndarray] = lambda hashes: np.ones(
        len(hashes), bool
    ),
) -> DataFrame:
    """Explode `text` into the verbatim and template windows that pass `hash_filter`, keeping other columns."""
    tokenizer = TemplateTokenizer()
    passthrough_schema = texts.drop("text").schema

    def iter_window_batches(
        tokens: Tokens, is_template: bool, passthrough: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        canonical = tokens.canonical()
        for rows, starts, sizes in span_fn(tokens):
            hashes = rabin_karp(canonical, starts, sizes).view(np.int64)
            selected = np.flatnonzero(hash_filter(hashes))
            if len(selected):
                rows = rows[selected]
                starts = starts[selected]
                sizes = sizes[selected]
                token_indices = concat_ranges(starts, sizes)
                window_columns = {
                    "hash": hashes[selected],
                    "is_template": np.full(len(selected), is_template),
                    "position": starts - list_offsets(tokens.sizes)[rows],
                    "kinds": to_list_array(tokens.kinds[token_indices], sizes),
                    "values": to_list_array(
                        tokens.values[token_indices].view(np.int64), sizes
                    ),
                    "ties": to_list_array(tokens.ties()[token_indices], sizes),
                }
                yield pa.record_batch(
                    dict(zip(passthrough_schema.names, passthrough.take(rows).columns))
                    | window_columns
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.select(passthrough_schema.names)
            for text_slice in iter_slices(batch["text"]):
                verbatim, template = tokenizer.read(decode_texts(text_slice))
                yield from iter_window_batches(verbatim, False, passthrough)
                yield from iter_window_batches(template, True, passthrough)
                passthrough = passthrough[len(text_slice) :]

    return texts.mapInArrow(
        process_partition, f"{passthrough_schema.toDDL()}, {_WINDOW_SCHEMA}"
    )


def _extract_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Extract windows from each item's original text and its lowercase form, in which no names are detected.

    Windows are deduplicated per pattern of repeated slot values (`ties`), keeping the lowest item id.
    This prevents join fan-out from items that share a template.
    """
    case_variants = F.explode(F.array("text", F.lower("text"))).alias("text")
    items = benchmark.select(
        F.col("item_id").cast("bigint").alias("item_id"), case_variants
    )
    windows = _extract_windows(items, partial(_iter_item_spans, window)).groupBy(
        "hash", "is_template", "ties"
    )
    return materialize(
        windows.agg(
            F.min(F.struct("item_id", "position", "values")).alias("item")
        ).drop("ties")
    )


def _is_consistent(slots: Column) -> Column:
    """Check that each item value has a single replacement and that distinct names remain distinct."""
    names = F.filter(slots, lambda slot: slot.kinds == NAME)
    has_single_replacement = F.size(F.array_distinct(slots.original)) == F.size(slots)
    return has_single_replacement & (
        F.size(F.array_distinct(names["values"])) == F.size(names)
    )


def _find_leaks(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per `DOC_KEY` for documents that contain benchmark text."""
    if window < _MIN_WINDOW_TOKENS:
        raise ValueError(f"A window needs at least {_MIN_WINDOW_TOKENS} tokens.")
    item_windows = _extract_item_windows(benchmark, window)
    sizes = item_windows.select(F.size("item.values")).distinct().collect()
    widths = [width for (width,) in sizes if width >= _MIN_WINDOW_TOKENS]
    span_fn = partial(_iter_document_spans, window, widths)
    doc_windows = _extract_windows(
        docs.select(*key_columns(), "text"), span_fn, build_bloom_filter(item_windows)
    )
    matches = doc_windows.join(item_windows, ["hash", "is_template"])

    # Windows with the same offset between document and item positions belong to one occurrence of the item.
    shift = (F.col("position") - F.col("item.position")).alias("shift")
    tokens = F.arrays_zip("kinds", F.col("item.values").alias("original"), "values")
    slots = F.flatten(
        F.collect_set(F.filter(tokens, lambda token: token.kinds >= NUMBER))
    )
    occurrences = matches.groupBy(*DOC_KEY, "item.item_id", "is_template", shift).agg(
        F.size(F.collect_set("position")).alias("windows"),
        F.array_distinct(slots).alias("slots"),
    )
    return (
        occurrences.filter(_is_consistent(F.col("slots")))
        .groupBy(*DOC_KEY)
        .agg(
            F.lit(True).alias("contaminated"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.expr("sum(if(is_template, 0, windows))").alias("n_verbatim_windows"),
            F.expr("sum(if(is_template, windows, 0))").alias("n_template_windows"),
        )
    )


def find_benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Add `contaminated`, the matching `item_ids`, `n_verbatim_windows` and `n_template_windows`.

    A document is contaminated if it shares `window` consecutive tokens with an item of `benchmark`
    (`item_id`, `text`), or all tokens of a shorter item: either verbatim, or as a template whose slots are
    filled consistently across the occurrence. A window shared by several items is attributed to the lowest
    id. A Bloom filter, bounded in size regardless of the benchmark, drops most windows before the join.

    If over half of a template window is slots, it is extended until it contains `window` / 2 literal words.
    An item made only of such windows also matches as one whole template. An item that is mostly slots and
    has fewer than two literal words, such as bare arithmetic, only matches verbatim.

    Null and empty texts never match on either side, and long texts are not truncated. An item with a null
    id flags contamination but is omitted from `item_ids`. Duplicate rows and items do not affect results,
    and each document is evaluated on its own text, regardless of its id. An empty benchmark marks every
    document clean; empty `docs` returns no rows. Other columns pass through.
    """
    clean_defaults = {"contaminated": F.lit(False), "item_ids": F.array()}
    count_defaults = {"n_verbatim_windows": F.lit(0), "n_template_windows": F.lit(0)}
    return join_findings(
        docs, _find_leaks(docs, benchmark, window), **clean_defaults, **count_defaults
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows that `find_benchmark_leaks` flags as contaminated. Columns are unchanged."""
    join_keys = [unused_column_name(docs, name) for name in DOC_KEY]
    leaks = _find_leaks(docs, benchmark, window).select(DOC_KEY).toDF(*join_keys)
    return join_group_stats(
        docs.withColumns(dict(zip(join_keys, key_columns()))),
        leaks,
        join_keys,
        "left_anti",
    ).drop(*join_keys)
