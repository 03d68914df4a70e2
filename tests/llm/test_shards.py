"""Tests for sharding data skewed by a heavily duplicated row."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forecourt.llm.jaccard import link_similar
from forecourt.llm.shards import aggregate_across_shards
from forecourt.llm.substrings import remove_repeated_passages
from tests.building import to_multiset, rows_of
from tests.llm.corpus import make_documents_df, generate_text

SHARD_BYTES, REPEATS = 20_000, 1000
PASSAGE = generate_text("passage", 24)
FILLER_DOCUMENTS = [(i, generate_text(i, 24)) for i in range(10, 2010)]


class RowCounts:
    """Assign the same key to every row and report per-shard and corpus-wide row counts."""

    def __init__(self, docs: pa.Table):
        self.hashes = self.routes = np.ones(len(docs), np.uint64)
        self.values = np.ones(len(docs), np.int64)

    def finish(self, totals: np.ndarray) -> pa.Table:
        return pa.table({"here": [len(totals)], "everywhere": totals[:1]})


@pytest.mark.parametrize("repeated", [(1, PASSAGE), (None, PASSAGE), (None, None)])
def test_duplicate_rows_do_not_cause_shard_skew(spark, repeated):
    docs = make_documents_df(spark, [repeated] * REPEATS + FILLER_DOCUMENTS)
    shards = aggregate_across_shards(
        docs, RowCounts, np.add, "here long, everywhere long", SHARD_BYTES
    ).collect()
    assert (
        {shard.everywhere for shard in shards}
        == {sum(shard.here for shard in shards)}
        == {docs.count()}
    )
    assert max(shard.here for shard in shards) < REPEATS / 4


def test_same_id_duplicates_across_shards_keep_their_columns_and_text(spark):
    docs = make_documents_df(
        spark, [(1, PASSAGE)] * REPEATS + [(2, PASSAGE), *FILLER_DOCUMENTS]
    ).withColumn("lot", F.expr("map(1, 2)"))
    deduplicated_df = remove_repeated_passages(docs, shard_bytes=SHARD_BYTES).filter(
        "lot[1] = 2"
    )
    assert rows_of(deduplicated_df, "doc_id", "text") == to_multiset(
        *[(1, PASSAGE)] * REPEATS, (2, ""), *FILLER_DOCUMENTS
    )


def test_links_all_duplicates_across_shards(spark):
    docs = make_documents_df(
        spark, [(1, PASSAGE)] * REPEATS + [(2, PASSAGE), *FILLER_DOCUMENTS]
    )
    linked_df = link_similar(docs, shard_bytes=SHARD_BYTES).filter("n_links > 0")
    assert rows_of(linked_df, "doc_id", "component_id", "n_links") == to_multiset(
        *[(1, 1, REPEATS)] * REPEATS, (2, 1, REPEATS)
    )
