"""Build a training mix from raw documents in five stages, each consuming the previous stage's full output.

Every stage takes (spark, docs, sf_dir), processes full texts and returns no rows for empty input. All but the
last preserve their input columns, regardless of name, and depend only on `doc_id` and `text`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.documents import WORD_PATTERN
from forecourt.llm.jaccard import drop_near_duplicates
from forecourt.llm.jobs import SOURCE_WEIGHTS, read_table
from forecourt.llm.lines import remove_common_blocks
from forecourt.llm.mixing import assign_cyclic_weights, mix_sources
from forecourt.llm.quality_rules import drop_low_quality_documents
from forecourt.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or empty texts and those failing the weighted quality rules. Duplicate rows get the same result."""
    return drop_low_quality_documents(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks that appear in an earlier document, and update `n_chars` for modified documents.

    Documents that lose all their words are dropped; those that had none are kept. Rows with the same id are
    not deduplicated against each other, and null ids sort last.
    """
    # Nest the input columns to avoid name collisions. Blank the nested text to avoid shuffling it twice.
    metadata = F.struct("*").withField("text", F.lit(""))
    deduped = remove_common_blocks(
        docs.select("doc_id", "text", metadata.alias("document"))
    )
    is_unchanged = F.size("removed_lines") == 0
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(is_unchanged, F.col("document.n_chars")).otherwise(
            F.length("text")
        )
        document = document.withField("n_chars", length)
    return (
        deduped.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
        .select(document.alias("kept"))
        .select("kept.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles).

    Duplicate rows collapse to one. Null and empty texts never match, and null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing benchmark text. Null and empty texts are kept; duplicate rows get the same result."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match cyclic weights (1, 2, 3, 1, 2, 3, ...) in source order.

    The null source sorts last, null and empty texts count as zero words, and duplicate rows are sampled
    identically. Adds `copy` and the sampling plan's columns, overwriting existing columns of the same name.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), free_shuffles=True)
    return docs
