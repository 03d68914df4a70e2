"""NumPy helpers for tasks: hashing, and many short lists stored end to end in one array."""

import numpy as np
import pyarrow as pa

# Two unrelated odd numbers, the bases of two independent polynomial hashes modulo 2^64.
BASE = 0x9E3779B97F4A7C15
OTHER_BASE = 0xD1342543DE82EF95
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def list_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each list starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each element, the number of its list."""
    return np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """`size` consecutive numbers from each start."""
    offsets = list_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(elements: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(list_offsets(sizes).astype(np.int32), elements)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def from_list_array(lists: pa.ChunkedArray) -> list[np.ndarray]:
    return list(lists.to_numpy(zero_copy_only=False))


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    changes = np.ones(len(ordered), bool)
    changes[1:] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(changes)


def first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """For each value, the position of its first occurrence."""
    order = np.argsort(values)
    starts = run_starts(values[order])
    first = np.empty(len(values), np.int32)
    first[order] = np.repeat(
        np.minimum.reduceat(order, starts), np.diff(starts, append=len(values))
    )
    return first


def first_occurrence_indices_by_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each hash, the position of its first occurrence within the same row."""
    return first_occurrence_indices(hashes + mix64(rows))


def is_first_occurrence(first: np.ndarray) -> np.ndarray:
    return first == np.arange(len(first), dtype=first.dtype)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64 well-spread bits, by the last step of SplitMix64."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of a byte array, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_from = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def piece(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        return mix64(
            (eight_from[at] & _LOW_BYTE_MASKS[np.minimum(left, 8)])
            + left.astype(np.uint64) * BASE
        )

    lengths = ends - starts
    hashes = piece(starts, lengths)
    longer = np.flatnonzero(lengths > 8)
    further = (lengths[longer] - 1) // 8
    span = np.repeat(longer, further)
    skipped = 8 * concat_ranges(1, further)
    rest = piece(starts[span] + skipped, lengths[span] - skipped)
    hashes[longer] += np.add.reduceat(rest, list_offsets(further)[:-1])
    return mix64(hashes)


def rabin_karp(
    tokens: np.ndarray, starts: np.ndarray, widths: np.ndarray | int, base: int = BASE
) -> np.ndarray:
    """The polynomial hash of each window of token hashes, at a cost that does not grow with its width."""
    sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * np.cumprod(np.full(len(tokens), base, np.uint64)), out=sums[1:])
    hashes = sums[starts + widths] - sums[starts]
    hashes *= np.cumprod(np.full(len(tokens), pow(base, -1, 2**64), np.uint64))[starts]
    return mix64(hashes)


def window_starts(
    sizes: np.ndarray, width: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """The start and the list of every window of `width` elements that lies within one list."""
    counts = np.maximum(sizes - width + 1, 0)
    return concat_ranges(list_offsets(sizes)[:-1], counts), parent_indices(counts)
