"""Remove blocks of lines that a document shares with an earlier document."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import list_offsets, parent_indices, rabin_karp
from forecourt.llm.documents import DOC_KEY, key_columns, text_or_empty, join_findings
from forecourt.llm.patience import IndexedSequence
from forecourt.operators.groups import join_group_stats
from forecourt.session import shuffle_partitions
from forecourt.sources.scratch import materialize

_PARTNER_KEY = ["partner", "partner_hash"]
_SALTED_PARTNER_KEY = [*_PARTNER_KEY, "salt"]
_DELETED_LINES_SCHEMA = pa.schema(
    {"rank": pa.int64(), "text_hash": pa.int64(), "line": pa.int32()}
)


def _fingerprint_lines(docs: DataFrame) -> DataFrame:
    """Return the line number, length and digest of each non-blank line, per `DOC_KEY`."""

    def fingerprint_line(line: Column, line_number: Column) -> Column:
        digest = F.unhex(F.md5(line))
        return F.struct(
            line_number.alias("number"),
            F.length(line).alias("chars"),
            digest.alias("digest"),
        )

    trimmed = F.transform(
        F.split(text_or_empty(), "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r"))
    )
    lines = F.filter(
        F.transform(trimmed, fingerprint_line), lambda line: line.chars > 0
    )
    fingerprints = docs.select(*key_columns(), lines.alias("lines")).dropDuplicates(
        DOC_KEY
    )
    return materialize(fingerprints.withColumn("n_lines", F.size("lines"))).filter(
        "n_lines > 0"
    )


def _generate_seeds(
    block_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield seeds: the shortest line spans of at least `block_chars` characters starting or ending at each line.

    A shorter text becomes a single seed. Any block of at least that length is covered by the seeds inside it,
    and every document containing the block produces those same seeds.
    """
    for batch in batches:
        line_counts = batch["n_lines"].to_numpy()
        hashes = batch["hashes"].flatten().to_numpy().view(np.uint64)
        char_offsets = list_offsets(batch["chars"].flatten().to_numpy())
        rows, offsets, line_indices = (
            parent_indices(line_counts),
            list_offsets(line_counts),
            np.arange(len(hashes)),
        )
        span_ends = np.maximum(
            np.searchsorted(char_offsets, char_offsets[:-1] + block_chars) - 1,
            line_indices,
        )
        span_starts = np.minimum(
            np.searchsorted(char_offsets, char_offsets[1:] - block_chars, "right") - 1,
            line_indices,
        )
        starts_seed = span_ends < offsets[rows + 1]
        ends_seed = (span_starts >= offsets[rows]) & (
            span_ends[span_starts] != line_indices
        )
        is_short_doc = np.diff(char_offsets[offsets]) < block_chars
        first = np.concatenate(
            [
                line_indices[starts_seed],
                span_starts[ends_seed],
                offsets[:-1][is_short_doc],
            ]
        )
        last = np.concatenate(
            [
                span_ends[starts_seed],
                line_indices[ends_seed],
                offsets[1:][is_short_doc] - 1,
            ]
        )
        seeds = {
            "hash": rabin_karp(hashes, first, last - first + 1).view(np.int64),
            "first": (first - offsets[rows[first]]).astype(np.int32),
            "last": (last - offsets[rows[first]]).astype(np.int32),
        }
        yield pa.record_batch(
            {name: batch[name].take(rows[first]) for name in DOC_KEY} | seeds
        )


def _match_earlier_seeds(seeds: DataFrame) -> DataFrame:
    """Return the seeds whose `hash` occurs in an earlier document, with the earliest one as `partner`.

    The partner is identified by its full key, so other texts with the same id are not paired as well.
    """
    earliest = F.min(
        F.struct(
            *[F.col(name).alias(alias) for name, alias in zip(DOC_KEY, _PARTNER_KEY)]
        )
    )
    hash_stats = seeds.groupBy("hash").agg(
        earliest.alias("earliest"), F.max("rank").alias("latest")
    )
    shared_hashes = hash_stats.filter("earliest.partner < latest").select(
        "hash", "earliest.*"
    )
    return join_group_stats(seeds, shared_hashes, ["hash"], "inner").filter(
        "partner < rank"
    )


def _find_candidate_pairs(fingerprints: DataFrame, block_chars: int) -> DataFrame:
    """Pair each document with each earlier `partner`, collecting the matching `seeds` from line `first` to `last`.

    There are at most two seeds per line, so the number of pairs grows linearly. A short hash is sufficient
    because alignment verifies each match.
    """
    hashes_expr = "transform(lines, line -> xxhash64(line.digest)) AS hashes"
    seeds = fingerprints.selectExpr(
        *DOC_KEY, "n_lines", "lines.chars AS chars", hashes_expr
    ).mapInArrow(
        partial(_generate_seeds, block_chars),
        "rank bigint, text_hash bigint, hash bigint, first int, last int",
    )
    span_bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
    seed_spans = F.collect_list(F.struct("first", "last")).alias("seeds")
    return (
        _match_earlier_seeds(seeds)
        .groupBy(*DOC_KEY, *_PARTNER_KEY)
        .agg(*span_bounds, seed_spans)
    )


def _align(
    block_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the lines to delete. Each partner's row must directly precede the documents paired with it."""
    for batch in batches:
        deleted_lines = []
        for row_index in range(len(batch)):
            (row,) = batch.slice(row_index, 1).to_pylist()
            lines, digests = row["lines"], [line["digest"] for line in row["lines"]]
            if row["rank"] == row["partner"]:
                partner_lines = IndexedSequence(digests)
                continue
            aligned = set()
            for block in partner_lines.common_blocks(digests):
                if (
                    len(block) == row["n_lines"]
                    or sum(lines[i]["chars"] for i in block) >= block_chars
                ):
                    aligned.update(block)
            # A diff preserves order on both sides, so it misses blocks that were moved or repeated.
            for seed in row["seeds"]:
                block = range(
                    seed["first"] - row["start"], seed["last"] - row["start"] + 1
                )
                if not aligned.issuperset(block) and partner_lines.holds(
                    digests[block.start : block.stop]
                ):
                    aligned.update(block)
            deleted_lines += [
                (row["rank"], row["text_hash"], lines[i]["number"]) for i in aligned
            ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(deleted_lines, pa.struct(_DELETED_LINES_SCHEMA))
        )


def _find_lines_to_delete(
    fingerprints: DataFrame, pairs: DataFrame, block_chars: int
) -> DataFrame:
    # Salt the documents paired with each partner to reduce skew, and replicate the partner once per salt bucket.
    salt = F.pmod(
        F.xxhash64(*DOC_KEY), F.lit(shuffle_partitions(fingerprints.sparkSession))
    )
    partner_lengths = fingerprints.select(*DOC_KEY, "n_lines").toDF(
        *_PARTNER_KEY, "reach"
    )
    salted = materialize(
        pairs.join(partner_lengths, _PARTNER_KEY).withColumn("salt", salt)
    )
    partners = salted.selectExpr(
        *_SALTED_PARTNER_KEY,
        "partner AS rank",
        "partner_hash AS text_hash",
        "0 AS start",
        "reach AS end"
    )
    # No block is longer than the partner, so a document with many partners only sends the relevant slice to each.
    later_docs = salted.selectExpr(
        *_SALTED_PARTNER_KEY,
        *DOC_KEY,
        "seeds",
        "greatest(first - reach, 0) AS start",
        "last + reach AS end"
    )
    combined = (
        partners.distinct()
        .unionByName(later_docs, allowMissingColumns=True)
        .join(fingerprints, DOC_KEY)
    )
    slices = combined.withColumn(
        "lines", F.expr("slice(lines, start + 1, end - start)")
    )
    sorted_slices = slices.repartition(*_SALTED_PARTNER_KEY).sortWithinPartitions(
        *_SALTED_PARTNER_KEY, "rank"
    )
    deleted_lines = sorted_slices.mapInArrow(
        partial(_align, block_chars), "rank bigint, text_hash bigint, line int"
    )
    return deleted_lines.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set("line")).alias("removed_lines")
    )


def remove_common_blocks(docs: DataFrame, block_chars: int = 30) -> DataFrame:
    """Remove blocks of lines that occur in an earlier document from `text`, and add `removed_lines`.

    Lines are trimmed for comparison and numbered from 0. Blank lines are ignored and never removed. Every
    block of at least `block_chars` characters that occurs in an earlier document is removed, regardless of how
    many documents contain it or where its parts first appear. A shorter text is removed only if it matches an
    entire earlier text. Each minimal block pairs the document with the earliest document containing it. The
    pair is aligned with patience diff, and moved or repeated blocks are matched separately.

    Null, empty and blank texts are unchanged. Long texts are not truncated. Rows with the same id, including
    duplicate rows, are not deduplicated against each other; the text hash breaks ties over which one contains
    a line first. Null ids sort last. Empty input returns no rows. Other columns pass through.
    """
    fingerprints = _fingerprint_lines(docs)
    pairs = _find_candidate_pairs(fingerprints, block_chars)
    annotated = join_findings(
        docs,
        _find_lines_to_delete(fingerprints, pairs, block_chars),
        removed_lines=F.array(),
    )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: F.get(lines, index)), "\n"
        )

    # Wrap the lines in an array so the text is split once rather than once per retained line.
    cleaned_text = F.transform(F.array(F.split("text", "\n")), rebuild_text)[0]
    return annotated.withColumn(
        "text",
        F.when(F.size("removed_lines") > 0, cleaned_text).otherwise(F.col("text")),
    )
