"""Detect personal data by bootstrapping context patterns, based on Snowball (Agichtein and Gravano, 2000).

Addresses and numbers in known formats are the seeds, and the words preceding them are the patterns. Each
pattern is scored by the instances it matches. Trusted patterns then label instances of unknown format, which
contribute to the pattern scores in the next iteration.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    to_list_array,
    to_struct_array,
    rabin_karp,
    window_starts,
)
from forecourt.llm.bit_filter import build_bloom_filter
from forecourt.llm.documents import DOC_KEY, key_columns, join_findings
from forecourt.llm.mentions import (
    HARMLESS,
    MAX_PATTERN_WORDS,
    SEED_KINDS,
    context_patterns,
    find_mentions,
)
from forecourt.llm.texts import Words, decode_texts, iter_slices, make_text_udf
from forecourt.operators.groups import join_group_stats
from forecourt.sources.scratch import materialize

DISCOVERED_KIND = "identifier"
KINDS = [*SEED_KINDS, DISCOVERED_KIND]

_MENTION_SCHEMA = "struct<start: bigint, end: bigint, kind: string, instance: binary, patterns: array<bigint>>"
# Penalties on a pattern's precision, relative to matching a harmless instance such as a date: one for an
# instance of unknown format, which may still be personal data, and one per ordinary word in a distinct text.
_UNKNOWN_WEIGHT, _WORD_WEIGHT = 0.25, 0.05


def _scan_mentions(texts: pa.Array) -> pa.Array:
    """Return the mentions in each text. Values are stored only as digests (`instance`), and patterns as hashes."""
    mentions_by_text = [
        [(text, *mention) for mention in find_mentions(text)]
        for text in decode_texts(texts)
    ]
    all_mentions = [
        mention for text_mentions in mentions_by_text for mention in text_mentions
    ]
    contexts = [context_patterns(text, start) for text, start, _, _ in all_mentions]
    words = Words(
        pc.ascii_lower(
            pa.array(
                [pattern for patterns in contexts for pattern in patterns], pa.string()
            )
        )
    )
    hashes = rabin_karp(words.hashes(), words.offsets[:-1], words.sizes).view(np.int64)
    digests = [
        hashlib.blake2b(text[start:end].encode(), digest_size=16)
        for text, start, end, _ in all_mentions
    ]
    mentions = to_struct_array(
        start=pa.array([start for _, start, _, _ in all_mentions], pa.int64()),
        end=pa.array([end for _, _, end, _ in all_mentions], pa.int64()),
        kind=pa.array([kind for _, _, _, kind in all_mentions], pa.string()),
        instance=pa.array([digest.digest() for digest in digests], pa.binary()),
        patterns=to_list_array(hashes, [len(patterns) for patterns in contexts]),
    )
    return to_list_array(
        mentions, [len(text_mentions) for text_mentions in mentions_by_text]
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    # Every mention contains a digit or an at sign, so other texts can skip the UDF.
    candidate_docs = docs.filter(F.col("text").rlike("[0-9@]"))
    mentions = make_text_udf(_scan_mentions, f"array<{_MENTION_SCHEMA}>")("text").alias(
        "mentions"
    )
    return materialize(candidate_docs.select(*key_columns(), mentions)).select(
        *DOC_KEY, F.inline("mentions")
    )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return the distinct `text` values. Only texts with a repeated hash need to go through `distinct`."""
    texts = docs.select(*key_columns(), "text").drop("rank")
    duplicate_hashes = materialize(
        texts.groupBy("text_hash").count().filter("count > 1").drop("count")
    )
    duplicates = join_group_stats(texts, duplicate_hashes, ["text_hash"], "left_semi")
    return (
        join_group_stats(texts, duplicate_hashes, ["text_hash"], "left_anti")
        .union(duplicates.distinct())
        .select("text")
    )


def _count_pattern_fillers(docs: DataFrame, pattern_counts: DataFrame) -> DataFrame:
    """Count how often each pattern (`hash`) precedes ordinary `words` rather than `mentions` in distinct texts."""
    may_be_pattern = build_bloom_filter(pattern_counts)

    def iter_candidate_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
        for words in map(Words, iter_slices(pc.ascii_lower(texts))):
            tokens = words.hashes()
            for width in range(1, MAX_PATTERN_WORDS + 1):
                hashes = rabin_karp(
                    tokens, window_starts(words.sizes, width)[0], width
                ).view(np.int64)
                yield hashes[may_be_pattern(hashes)]

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = np.unique(
                np.concatenate(list(iter_candidate_hashes(batch["text"]))),
                return_counts=True,
            )
            yield pa.record_batch({"hash": hashes, "times": counts})

    batch_counts = _deduplicate_texts(docs).mapInArrow(
        count_patterns, "hash bigint, times bigint"
    )
    occurrences = pattern_counts.join(
        batch_counts.groupBy("hash").agg(F.sum("times").alias("times")), "hash", "left"
    )
    return materialize(
        occurrences.selectExpr(
            "hash AS pattern", "greatest(times - mentions, 0) AS words"
        )
    )


def _score_patterns(graph: DataFrame, filler_counts: DataFrame) -> DataFrame:
    """Compute each pattern's `support` (personal data instances matched) and `precision` (their weighted share)."""
    pattern_stats = graph.groupBy("pattern").agg(
        F.sum("confidence").alias("personal"),
        F.count("confidence").alias("judged"),
        F.count_if(F.isnull("confidence")).alias("unknown"),
        F.count_if(F.col("confidence") > 0).alias("support"),
    )
    precision = f"personal / (judged + {_UNKNOWN_WEIGHT} * unknown + {_WORD_WEIGHT} * words + 1)"
    return pattern_stats.join(filler_counts, "pattern").selectExpr(
        "pattern", "support", f"{precision} AS precision"
    )


def _discover_identifiers(
    docs: DataFrame,
    mentions: DataFrame,
    iterations: int,
    min_confidence: float,
    min_support: int,
) -> DataFrame:
    """Return the instances of unknown format matched by trusted patterns, with their confidence in `earned`."""
    confidence = (F.col("kind") != HARMLESS).cast("double").alias("confidence")
    matches = (
        mentions.drop("rank")
        .distinct()
        .select("instance", confidence, F.explode("patterns").alias("pattern"))
    )
    edges = materialize(matches.groupBy(matches.columns).count())
    pattern_counts = edges.groupBy(F.col("pattern").alias("hash"))
    pattern_counts = pattern_counts.agg(
        F.count("*").alias("instances"), F.sum("count").alias("mentions")
    )
    filler_counts = _count_pattern_fillers(
        docs, materialize(pattern_counts.filter(F.col("instances") >= min_support))
    )

    unlabelled_edges = edges.filter("confidence IS NULL")
    is_trusted = (F.col("precision") >= min_confidence) & (
        F.col("support") >= min_support
    )
    discovered = unlabelled_edges.select(
        "instance", F.col("confidence").alias("earned")
    ).limit(0)
    for _ in range(iterations):
        graph = edges.join(discovered, "instance", "left")
        graph = graph.withColumn("confidence", F.coalesce("confidence", "earned"))
        trusted_patterns = _score_patterns(graph, filler_counts).filter(is_trusted)
        trusted_matches = join_group_stats(
            unlabelled_edges, trusted_patterns, ["pattern"], "inner"
        ).groupBy("instance")
        # Multiples of 2^-16 sum exactly, so task completion order cannot change a threshold comparison.
        discovered = materialize(
            trusted_matches.agg(
                (F.floor(F.max("precision") * 2**16) / 2**16).alias("earned")
            )
        )
        if discovered.isEmpty():
            break
    return discovered


def find_personal_data(
    docs: DataFrame,
    iterations: int = 3,
    min_confidence: float = 0.7,
    min_support: int = 3,
) -> DataFrame:
    """Add `personal_data`: the `kind`, `start`, `end` and `confidence` of each span, sorted by kind and start.

    Offsets are zero-based code points, end exclusive. Seeds are always reported with confidence 1: email
    addresses, IPv4 addresses, card numbers that pass the Luhn check and international phone numbers. A pattern
    is trusted if its precision is at least `min_confidence` and it matches at least `min_support` distinct
    personal data instances. Values that trusted patterns find within `iterations` passes are labelled
    `identifier` wherever they occur in the corpus.

    Null and empty texts have no spans. Long texts are not truncated. Each instance counts once towards a
    pattern's support, and ordinary words are counted over distinct texts, so duplicate texts and rows do not
    affect confidence; each still gets its spans, regardless of id. Empty input returns no rows. Other columns
    pass through, including nulls.
    """
    mentions = _extract_mentions(docs)
    discovered = _discover_identifiers(
        docs, mentions, iterations, min_confidence, min_support
    )
    seeds = mentions.filter(F.col("kind").isin(*SEED_KINDS)).withColumn(
        "earned", F.lit(1.0)
    )
    identifiers = (
        mentions.filter("kind IS NULL")
        .join(discovered, "instance")
        .withColumn("kind", F.lit(DISCOVERED_KIND))
    )
    kind_order = F.array_position(F.lit(KINDS), F.col("kind")).alias("order")
    span = F.struct(
        kind_order, "kind", "start", "end", F.col("earned").alias("confidence")
    )

    def drop_sort_key(span_struct: Column) -> Column:
        return span_struct.dropFields("order")

    spans = F.transform(F.sort_array(F.collect_set(span)), drop_sort_key)
    findings = (
        seeds.unionByName(identifiers)
        .groupBy(*DOC_KEY)
        .agg(spans.alias("personal_data"))
    )
    return join_findings(docs, findings, personal_data=F.array())
