"""A batch of texts as flat arrays of words or characters, for work inside tasks."""

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.llm.arrays import hash_spans, list_offsets, parent_indices, run_starts

# Working arrays are many times the size of their text, so batches are taken a slice at a time.
SLICE_ROWS = 1 << 11
_SLICE_BYTES = 1 << 18

# Kinds of characters. From ACCENT on they belong to a word of letters; from LOWER on they are letters.
SPACE, MARK, DIGIT, ACCENT, LOWER, UPPER = range(6)


def make_text_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[..., Column]:
    """Make a column function from one that maps texts to as many results. No text is ever cut."""

    def on_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(part) for part in iter_slices(texts)])

    return F.arrow_udf(on_texts, result_type)


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    lengths = np.maximum(
        pc.binary_length(texts).fill_null(0).to_numpy(), _SLICE_BYTES // SLICE_ROWS
    )
    starts = run_starts(list_offsets(lengths)[:-1] // _SLICE_BYTES)
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def encode_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in encode_texts(texts)]


class Words:
    """The runs of bytes between ASCII white space. `sizes` says how many each text has."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.texts = encode_texts(texts)
        self.data = np.frombuffer(b" ".join([*self.texts, b""]), np.uint8)
        self.text_starts = list_offsets([len(text) + 1 for text in self.texts])
        inside = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.offsets = np.searchsorted(edges, self.text_starts) // 2
        self.sizes = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def echoes(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each word repeats the one before it in its text."""
        rows = parent_indices(self.sizes)
        same = np.zeros(len(hashes), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
        return same


def _classify_character(character: str) -> int:
    if character.isalpha():
        return UPPER if character.isupper() else LOWER
    if character.isdecimal():
        return DIGIT
    if character in " \t\n\v\f\r":
        return SPACE
    return ACCENT if unicodedata.category(character).startswith("M") else MARK


class Characters:
    """The code points of texts with their kinds and lower case. Each text stands between two spaces."""

    def __init__(self, texts: list[str]):
        self.points = np.frombuffer(
            "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
        )
        self.sizes = np.array([len(text) + 2 for text in texts], np.int64)
        self.offsets = list_offsets(self.sizes)
        places = self.points.astype(np.intp)
        counts = np.bincount(places)
        kinds = np.zeros(len(counts), np.uint8)
        lower = np.zeros(len(counts), np.uint32)
        for point in np.flatnonzero(counts).tolist():
            kinds[point], lower[point] = _classify_character(chr(point)), ord(
                chr(point).lower()[0]
            )
        self.kinds = kinds[places]
        self.lower = lower[places]

    def among(self, characters: str) -> np.ndarray:
        return np.logical_or.reduce(
            [self.points == ord(character) for character in characters]
        )

    def count(self, chosen: np.ndarray) -> np.ndarray:
        """How many characters of each text are chosen."""
        return np.add.reduceat(chosen, self.offsets[:-1], dtype=np.int64)
