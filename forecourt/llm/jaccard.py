"""An exact self-join of documents by the Jaccard similarity of their word shingles."""

import hashlib
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    OTHER_BASE,
    first_occurrence_indices_by_row,
    is_first_occurrence,
    list_offsets,
    rabin_karp,
    window_starts,
)
from forecourt.llm.components import connected_components
from forecourt.llm.documents import (
    DOC_KEY,
    key_columns,
    unused_column_name,
    join_findings,
)
from forecourt.llm.prefixes import (
    BAND_SETS,
    LIST_LENGTH,
    find_similarity_links,
    choose_prefix_length,
    meets_jaccard_threshold,
)
from forecourt.llm.shards import aggregate_across_shards
from forecourt.llm.texts import Words
from forecourt.operators.groups import join_group_stats
from forecourt.sources.scratch import materialize

_PROFILE_SCHEMA = "rank bigint, text_hash bigint, doc_id bigint, size bigint, tokens array<bigint>, prefix int, "
_PROFILE_SCHEMA += "digest binary"
# A token packs a shingle's frequency class above 56 bits of its hash, so that tokens sort rarest first.
_HASH_BITS, _CLASSES_PER_DOUBLING = 56, 2
# Keep shards small: a task holds both the shingles and its output token lists in memory.
_SHARD_BYTES = 3 << 20


class _ShingleShard:
    """The distinct shingles of each document in a shard. Their aggregated totals are document frequencies."""

    def __init__(self, docs: pa.Table, width: int, threshold: Fraction):
        self.docs = docs.select([*DOC_KEY, "doc_id"])
        self.threshold = threshold
        words = Words(pc.ascii_lower(docs["text"]))
        tokens = words.hashes()
        widths = np.clip(words.sizes, 1, width)
        starts, rows = window_starts(words.sizes, widths)
        hashes = rabin_karp(tokens, starts, widths[rows])
        is_first = is_first_occurrence(first_occurrence_indices_by_row(hashes, rows))
        self.rows = rows[is_first]
        self.hashes = hashes[is_first]
        self.routes = rabin_karp(
            tokens, starts[is_first], widths[self.rows], OTHER_BASE
        )
        self.values = np.ones(len(self.rows), np.int8)

    def finish(self, totals: np.ndarray) -> pa.Table:
        """Return each document's shingle count and, if it shares enough shingles to match, its shared tokens."""
        n_docs, is_shared = len(self.docs), totals > 1
        sizes = np.bincount(self.rows, minlength=n_docs)
        min_overlap = np.maximum(
            -(-sizes * self.threshold.numerator // self.threshold.denominator), 1
        )
        offsets = list_offsets(np.bincount(self.rows[is_shared], minlength=n_docs))
        frequency_classes = np.round(
            _CLASSES_PER_DOUBLING * np.log2(totals[is_shared])
        ).astype(np.int64)
        shared_tokens = frequency_classes << _HASH_BITS | (
            self.hashes[is_shared] >> 64 - _HASH_BITS
        ).astype(np.int64)
        tokens = [None] * n_docs
        prefixes = [None] * n_docs
        digests = [None] * n_docs
        for row in np.flatnonzero(np.diff(offsets) >= min_overlap):
            doc_tokens = tokens[row] = np.sort(
                shared_tokens[offsets[row] : offsets[row + 1]]
            )
            prefixes[row] = choose_prefix_length(
                np.exp2((doc_tokens >> _HASH_BITS) / _CLASSES_PER_DOUBLING),
                min_overlap[row],
            )
            digests[row] = hashlib.blake2b(
                np.append(doc_tokens, sizes[row]), digest_size=16
            ).digest()
        profiles = self.docs.append_column("size", pa.array(sizes))
        profiles = profiles.append_column(
            "tokens", pa.array(tokens, pa.list_(pa.int64()))
        )
        profiles = profiles.append_column("prefix", pa.array(prefixes, pa.int32()))
        return profiles.append_column("digest", pa.array(digests, pa.binary()))


def _cluster_documents(
    docs: DataFrame,
    shingle_words: int,
    similarity: float,
    shard_bytes: int = _SHARD_BYTES,
    list_length: int = LIST_LENGTH,
    band_sets: int = BAND_SETS,
) -> DataFrame:
    """Return `size`, `n_links` and `first` (the cluster representative's key and id) per `DOC_KEY`."""
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the similarity must be above 0 and up to 1."
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = docs.select(
        *key_columns(), F.col("doc_id").cast("bigint").alias("doc_id"), "text"
    )
    shard_factory = partial(_ShingleShard, width=shingle_words, threshold=threshold)
    profiles = materialize(
        aggregate_across_shards(
            texts, shard_factory, np.add, _PROFILE_SCHEMA, shard_bytes
        ),
        free_shuffles=True,
    )

    # Equal-sized documents that differ only in corpus-unique shingles have the same links, so join them as one set.
    doc_ref = F.struct(*DOC_KEY, "doc_id")
    by_digest = profiles.filter("digest IS NOT NULL").groupBy(
        "digest", "size", "prefix"
    )
    token_sets = by_digest.agg(
        F.first("tokens").alias("tokens"),
        F.count("*").alias("members"),
        F.min(doc_ref).alias("first"),
    )
    token_sets = materialize(
        token_sets.withColumn("node", F.monotonically_increasing_id()),
        free_shuffles=True,
    )
    links = find_similarity_links(
        token_sets.drop("digest", "first"), threshold, list_length, band_sets
    )

    members_match = meets_jaccard_threshold(
        F.size("tokens").cast("bigint"), 2 * F.col("size"), threshold
    )
    linked = token_sets.join(connected_components(links), "node", "left")
    linked = linked.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    ).select(
        "digest",
        "first",
        F.coalesce("leader", "node").alias("leader"),
        (
            F.zeroifnull("links")
            + F.when(members_match, F.col("members") - 1).otherwise(0)
        ).alias("n_links"),
    )
    representatives = linked.groupBy("leader").agg(F.min("first").alias("first"))
    clusters = join_group_stats(linked.drop("first"), representatives, ["leader"])
    representative = (
        F.when(F.col("n_links") > 0, F.col("first")).otherwise(doc_ref).alias("first")
    )
    singletons = profiles.filter("digest IS NULL").select(
        *DOC_KEY, "size", F.lit(0), doc_ref
    )
    return (
        profiles.join(clusters, "digest")
        .select(*DOC_KEY, "size", "n_links", representative)
        .union(singletons)
        .distinct()
    )


def link_similar(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8, **task_limits: int
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the lowest id in the connected component) and `n_links`.

    Each document is represented as a set of shingles of `shingle_words` words, after ASCII lowercasing; a
    shorter text forms one shingle. Two documents are linked if their Jaccard similarity is at least
    `similarity`. There are no false negatives: shingles are counted over the whole corpus, and adaptive
    prefix filtering only prunes pairs that cannot match. `task_limits` accepts `shard_bytes`, `list_length`
    and `band_sets`, which limit task size without affecting results.

    Null, empty and blank texts have no shingles or links. Long texts are not truncated. Duplicate rows link
    to each other, but rows that only share an id do not. A component whose ids are all null has a null
    `component_id`. Empty input returns no rows. Other columns pass through.
    """
    clusters = _cluster_documents(docs, shingle_words, similarity, **task_limits)
    output_columns = [
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        "n_links",
    ]
    return join_findings(docs, clusters.select(*DOC_KEY, *output_columns))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8, **task_limits: int
) -> DataFrame:
    """Keep only the row with the lowest id in each cluster found by `link_similar`. No columns are added.

    Ties on id are broken by text hash. Texts without words are not clustered and are kept once per id.
    """
    clusters = _cluster_documents(docs, shingle_words, similarity, **task_limits)
    join_keys = [unused_column_name(docs, name) for name in DOC_KEY]
    representatives = (
        clusters.filter("rank = first.rank AND text_hash = first.text_hash")
        .select(DOC_KEY)
        .toDF(*join_keys)
    )
    # Deduplicate before the join, so that each task shuffles only one copy of a duplicate row.
    deduplicated = docs.withColumns(dict(zip(join_keys, key_columns()))).dropDuplicates(
        join_keys
    )
    return deduplicated.join(representatives, join_keys, "left_semi").drop(*join_keys)
