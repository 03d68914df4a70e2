"""Helpers for building small test corpora. All text, names, numbers and credentials are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}
_SYLLABLES = "ba ce di fo gu ha ki lo mu ne pa ri so tu ve wy"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "\x00",
    "a b c\x85d\x1ce",
    "😀 𝒜 é İß",
    "12 + 3",
    "\n\n",
]


def generate_text(seed, n_words: int, syllables: str = _SYLLABLES) -> str:
    """Generate a single line of random pseudo-words formatted as sentences."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    )


def mutate_text(text: str, seed, n_edits: int) -> str:
    """Replace random words, using a vocabulary small enough that two copies may get identical edits."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["alpha", "beta", f"own{seed}"])
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(
    spark: SparkSession, texts, id_column: str = "doc_id"
) -> DataFrame:
    """Build a DataFrame from (id, text) pairs, or from plain texts with IDs assigned from 0."""
    pairs = [
        entry if isinstance(entry, tuple) else (i, entry)
        for i, entry in enumerate(texts)
    ]
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in pairs], schema)
    )


def collect_sorted(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet. Omitted tables are empty, and short rows are padded with nulls."""
    for name, columns in _SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
