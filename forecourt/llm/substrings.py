"""Corpus-wide substring deduplication using Rabin-Karp hashes of sliding word windows."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from forecourt.llm.arrays import (
    OTHER_BASE,
    to_list_array,
    to_struct_array,
    first_occurrence_indices_by_row,
    is_first_occurrence,
    list_offsets,
    rabin_karp,
    window_starts,
)
from forecourt.llm.documents import MAX_RANK
from forecourt.llm.shards import SHARD_BYTES, aggregate_across_shards
from forecourt.llm.texts import Words

_FINDINGS_SCHEMA = "n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"


class _WindowShard:
    """A shard with word windows as keys and document ids as values. The minimum id marks the first occurrence."""

    def __init__(self, docs: pa.Table, width: int):
        self.docs = docs
        self.width = width
        self.words = Words(docs["text"])
        self.starts, self.rows = window_starts(self.words.sizes, width)
        word_hashes = self.words.hashes()
        self.hashes = rabin_karp(word_hashes, self.starts, width)
        self.routes = rabin_karp(word_hashes, self.starts, width, OTHER_BASE)
        self.values = (
            docs["doc_id"].cast(pa.int64()).fill_null(MAX_RANK).to_numpy()[self.rows]
        )

    def finish(self, totals: np.ndarray) -> pa.Table:
        is_duplicate = (totals < self.values) | ~is_first_occurrence(
            first_occurrence_indices_by_row(self.hashes, self.rows)
        )
        rows, starts, ends = self._merged(
            self.rows[is_duplicate], self.starts[is_duplicate]
        )
        span_counts = np.bincount(rows, minlength=len(self.docs))
        doc_offsets = self.words.offsets[rows]
        result_columns = {
            "text": self._without(span_counts, starts, ends),
            "n_words": self.words.sizes,
            "n_removed": np.bincount(rows, ends - starts, len(self.docs)).astype(
                np.int64
            ),
            "removed": to_list_array(
                to_struct_array(start=starts - doc_offsets, end=ends - doc_offsets),
                span_counts,
            ),
        }
        return pa.table(
            dict(zip(self.docs.column_names, self.docs.columns)) | result_columns
        )

    def _merged(self, rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Merge overlapping or adjacent windows into maximal spans."""
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (np.diff(starts) > self.width) | (np.diff(rows) != 0)
        is_span_start = is_boundary[:-1]
        is_span_end = is_boundary[1:]
        return (
            rows[is_span_start],
            starts[is_span_start],
            starts[is_span_end] + self.width,
        )

    def _without(
        self, span_counts: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        words = self.words
        offsets = list_offsets(span_counts)
        byte_spans = np.column_stack([words.starts[starts], words.ends[ends - 1]])
        texts = list(words.texts)
        for row in np.flatnonzero(span_counts):
            boundaries = [
                0,
                *(
                    byte_spans[offsets[row] : offsets[row + 1]].ravel()
                    - words.text_starts[row]
                ),
                None,
            ]
            texts[row] = b"".join(
                texts[row][start:end]
                for start, end in zip(boundaries[0::2], boundaries[1::2])
            )
        return pa.array(
            texts, pa.binary(), mask=self.docs["text"].is_null().to_numpy()
        ).view(pa.string())


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from `text` every sequence of `window` consecutive words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same text. Windows are matched
    against the original input, words are not normalized, and whitespace around a removed span is preserved. Adds
    `n_words`, `n_removed` and `removed`, the maximal removed spans as zero-based word offsets, end exclusive.

    Null and empty texts have no words and are left unchanged, as are all texts shorter than a window. Long texts
    are not truncated. Rows with the same id, including duplicate rows, are not deduplicated against each other,
    and null ids sort last. Empty input returns no rows. Other columns pass through.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    findings_schema = StructType.fromDDL(_FINDINGS_SCHEMA)
    input_df = docs.drop(*findings_schema.names)
    aliases = [
        name if name in ("doc_id", "text") else f"other_{i}"
        for i, name in enumerate(input_df.columns)
    ]
    aliased_df = input_df.toDF(*aliases)
    schema = StructType([*aliased_df.schema, *findings_schema])
    deduped_df = aggregate_across_shards(
        aliased_df, partial(_WindowShard, width=window), np.minimum, schema, shard_bytes
    )
    return deduped_df.toDF(*input_df.columns, *findings_schema.names)
