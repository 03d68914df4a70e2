"""Corpus-wide aggregation over hashed keys that outnumber the words in the corpus.

One Spark row per key would shuffle many times the size of the corpus. Instead, documents are grouped into
shards of a few megabytes, and keys are shuffled as packed blocks in three stages:

1. Group by shard: pre-aggregate locally, so even the most frequent key is emitted only once per shard.
2. Group by key bucket: aggregate each key across all shards and respond to each block in its original key order.
3. Group by shard again: cogroup the responses with the texts, whose shuffle Spark reuses from stage 1.

With many thousands of buckets, blocks would be nearly empty, so keys are then routed through an intermediate
bucket that aggregates them again. Two hops keep blocks full and limit hot-key skew up to a petabyte.

Shard and bucket assignments depend on row contents or a materialized salt, so task retries produce the same blocks.
"""

import math
from collections.abc import Callable
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.llm.arrays import (
    first_occurrence_indices,
    is_first_occurrence,
    run_starts,
)
from forecourt.session import shuffle_partitions
from forecourt.sources.scratch import materialize

SHARD_BYTES, MAX_FAN_OUT = 6 << 20, 1 << 14
_SMALLEST_SHARD, _ROW_BYTES = 256 << 10, 32
_REQUEST_SCHEMA = "sender int, shard int, hashes binary, routes binary, values binary"
_RESPONSE_SCHEMA = "sender int, shard int, corrections binary"


class Shard(Protocol):
    """The key-value pairs extracted from a shard's documents.

    Each key is identified by two independent hashes. `routes` selects its bucket and `hashes` distinguishes keys
    within a bucket, so the collision probability per key, about 1e-13, does not grow with the corpus.
    """

    hashes: np.ndarray
    routes: np.ndarray
    values: np.ndarray

    def finish(self, totals: np.ndarray) -> pa.Table:
        """Build the output rows from each key's corpus-wide aggregate."""


def _pack(values: np.ndarray, block_starts: np.ndarray) -> pa.Array:
    """Pack 64-bit integers into byte-transposed blocks, low bytes first, to improve shuffle compression."""
    blocks = np.split(values.view(np.uint8).reshape(-1, 8), block_starts)[1:]
    return pa.array([block.T.tobytes() for block in blocks], pa.binary())


def _unpack(blocks: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    parts = [np.empty((0, 8), np.uint8)]
    parts += [
        np.frombuffer(block, np.uint8).reshape(8, -1).T for block in blocks.to_pylist()
    ]
    values = np.ascontiguousarray(np.concatenate(parts)).view(np.int64).ravel()
    return values, np.cumsum([len(part) for part in parts])[:-1]


def _aggregate_by_key(
    hashes: np.ndarray, values: np.ndarray, agg_func: np.ufunc
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's first-occurrence index and an array holding the key's aggregate at that index."""
    first_indices = first_occurrence_indices(hashes)
    totals = values.astype(np.int64)
    is_duplicate = ~is_first_occurrence(first_indices)
    agg_func.at(totals, first_indices[is_duplicate], totals[is_duplicate])
    return first_indices, totals


class _ReceivedBlocks:
    """The blocks received by a key bucket. Implements `Shard` so they can be forwarded to the next hop."""

    def __init__(self, blocks: pa.Table):
        self._blocks = blocks
        self.hashes, self._cuts = _unpack(blocks["hashes"])
        self.routes = _unpack(blocks["routes"])[0]
        self.values = _unpack(blocks["values"])[0]

    def finish(self, totals: np.ndarray) -> pa.Table:
        # Most keys have a single sender, so their XOR correction is zero and compresses well.
        corrections = _pack(totals ^ self.values, self._cuts)
        return self._blocks.select(["sender", "shard"]).append_column(
            "corrections", corrections
        )


class _ShuffleNetwork(NamedTuple):
    """A multi-hop shuffle. Each shard sends to `fan_out` buckets, and equal keys are co-located after `hops` hops."""

    fan_out: int
    hops: int
    total: np.ufunc

    @property
    def shards(self) -> int:
        return self.fan_out**self.hops

    def grouped(self, df: DataFrame, key: str = "shard") -> GroupedData:
        return df.repartitionById(
            min(self.shards, shuffle_partitions(df.sparkSession)), key
        ).groupBy(key)

    def _outgoing(
        self, shard: Shard, first_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the distinct keys in send order, and the outgoing bucket of each."""
        distinct_indices = np.flatnonzero(is_first_occurrence(first_indices))
        buckets = (shard.routes[distinct_indices] % self.fan_out).astype(np.uint16)
        order = np.argsort(buckets, kind="stable")
        return distinct_indices[order], buckets[order]

    def finished(
        self,
        shards: GroupedData,
        read_shard: Callable[[pa.Table], Shard],
        schema: StructType | str,
        hop: int = 1,
    ) -> DataFrame:
        remaining_fan_out = self.fan_out ** (self.hops - hop)

        def build_requests(rows: pa.Table) -> pa.Table:
            shard, sender = read_shard(rows), rows["shard"][0]
            first_indices, totals = _aggregate_by_key(
                shard.hashes, shard.values, self.total
            )
            send_indices, buckets = self._outgoing(shard, first_indices)
            block_starts = run_starts(buckets)
            forward_indices = (
                send_indices if remaining_fan_out > 1 else send_indices[:0]
            )
            blocks = {
                "sender": pa.repeat(sender, len(block_starts)),
                "shard": sender.as_py() * self.fan_out % self.shards
                + buckets[block_starts].astype(np.int32),
                "hashes": _pack(shard.hashes[send_indices], block_starts),
                "routes": _pack(
                    shard.routes[forward_indices] // self.fan_out % remaining_fan_out,
                    block_starts,
                ),
                "values": _pack(totals[send_indices], block_starts),
            }
            return pa.table(blocks)

        def build_responses(blocks: pa.Table) -> pa.Table:
            received = _ReceivedBlocks(blocks)
            first_indices, totals = _aggregate_by_key(
                received.hashes, received.values, self.total
            )
            return received.finish(totals[first_indices])

        def apply_responses(rows: pa.Table, blocks: pa.Table) -> pa.Table:
            shard = read_shard(rows)
            first_indices, totals = _aggregate_by_key(
                shard.hashes, shard.values, self.total
            )
            totals[self._outgoing(shard, first_indices)[0]] ^= _unpack(
                blocks.sort_by("shard")["corrections"]
            )[0]
            return shard.finish(totals[first_indices])

        requests = self.grouped(shards.applyInArrow(build_requests, _REQUEST_SCHEMA))
        responses_df = (
            self.finished(requests, _ReceivedBlocks, _RESPONSE_SCHEMA, hop + 1)
            if remaining_fan_out > 1
            else requests.applyInArrow(build_responses, _RESPONSE_SCHEMA)
        )
        return shards.cogroup(self.grouped(responses_df, "sender")).applyInArrow(
            apply_responses, schema
        )


def _add_shard_keys(docs: DataFrame, max_key_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows with the shard key column `lot` added, and their total size in bytes.

    The shard key is a hash of id and text. If the duplicates of a row exceed `max_key_bytes`, each gets its own
    salted key instead. The salt cannot be derived from the contents of identical rows, so they are materialized.
    """
    hashed_df = docs.withColumn("lot", F.xxhash64("doc_id", "text"))
    size = F.sum(F.zeroifnull(F.octet_length("text")) + _ROW_BYTES)
    key_stats_df = hashed_df.groupBy("lot").agg(
        size.alias("size"), ((F.count("*") > 1) & (size > max_key_bytes)).alias("hot")
    )
    total_bytes, has_hot_keys = key_stats_df.agg(
        F.sum("size"), F.bool_or("hot")
    ).first()
    if not has_hot_keys:
        return hashed_df, total_bytes or 1
    hot_keys_df = materialize(key_stats_df.where("hot").select("lot"))
    salted_df = hashed_df.join(hot_keys_df, "lot", "left_semi").withColumn(
        "lot", F.xxhash64(F.monotonically_increasing_id())
    )
    balanced_df = hashed_df.join(hot_keys_df, "lot", "left_anti").unionByName(
        materialize(salted_df)
    )
    return balanced_df.select(hashed_df.columns), total_bytes


def aggregate_across_shards(
    docs: DataFrame,
    read_shard: Callable[[pa.Table], Shard],
    agg_func: np.ufunc,
    schema: StructType | str,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Aggregate each key's values across all documents with `agg_func`, then call `finish` on every shard.

    `read_shard` receives a shard's rows sorted by `doc_id` and `text`. A task needs about 30 times `shard_bytes`
    of memory. The shard size never affects the result.
    """
    # Materializing makes all nested fields nullable, so each shard is cast back to the input schema.
    input_schema = to_arrow_schema(docs.schema)

    def read_sorted_shard(rows: pa.Table) -> Shard:
        return read_shard(
            rows.drop_columns("shard")
            .cast(input_schema)
            .sort_by([("doc_id", "ascending"), ("text", "ascending")])
        )

    keyed_df, total_bytes = _add_shard_keys(docs, shard_bytes // 4)
    min_shards = min(
        shuffle_partitions(docs.sparkSession), math.ceil(total_bytes / _SMALLEST_SHARD)
    )
    target_shards = max(math.ceil(total_bytes / shard_bytes), min_shards)
    hops = max(math.ceil(math.log(target_shards, MAX_FAN_OUT)), 1)
    network = _ShuffleNetwork(math.ceil(target_shards ** (1 / hops)), hops, agg_func)
    sharded_df = keyed_df.withColumn(
        "shard", F.pmod("lot", F.lit(network.shards)).cast("int")
    ).drop("lot")
    return network.finished(network.grouped(sharded_df), read_sorted_shard, schema)
