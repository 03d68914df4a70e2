"""Incremental secret scanning across all file versions. Each distinct blob is scanned once per rule version.

Uses only built-in Spark SQL functions.
"""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.llm.documents import text_or_empty, join_lookup
from forecourt.sources.files import Folder
from forecourt.sources.scratch import materialize

_SCANS = "scans"
_LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: bigint, end: bigint>>"


class SecretRule(NamedTuple):
    """A Java regex with no empty matches. A match is reported if its `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule definition, so editing the rule triggers a rescan of all blobs with it."""
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented formats of common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]+@"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def _content_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return one row per scan of a `blob`, with the versions of the `rules` applied and their `findings`."""
    if not Folder(spark, ledger_dir).has(_SCANS):
        return (
            spark.range(0)
            .select(F.lit(None).cast(f"struct<{_LEDGER_SCHEMA}>").alias("scan"))
            .select("scan.*")
        )
    return spark.read.schema(_LEDGER_SCHEMA).parquet(f"{ledger_dir}/{_SCANS}")


def _match_lengths(rule: SecretRule) -> Column:
    """For each match of a pending rule, return the preceding gap, its length and whether it meets `min_length`."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def measure_match(part: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule"),
            F.length(part.gap).alias("gap"),
            F.length(part.match).alias("length"),
            (F.length(part.secret) >= rule.min_length).alias("counts"),
        )

    should_extract = F.array_contains("rules", rule.version) & F.col("text").rlike(
        rule.pattern
    )
    return F.when(should_extract, F.transform(parts, measure_match)).otherwise(
        F.array()
    )


def _scan_pending(pending_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan pending texts and return their ledger rows. Offsets are a running sum of gap and match lengths."""
    exploded_matches = F.posexplode_outer(F.concat(*map(_match_lengths, rules))).alias(
        "number", "match"
    )
    matches_df = pending_df.select("blob", "rules", exploded_matches).select(
        "blob", "rules", "number", "match.*"
    )
    window = (
        Window.partitionBy("blob", "rule")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = (
        matches_df.distinct()
        .repartition("blob")
        .withColumn("end", F.expr("sum(gap + length)").over(window))
    )
    finding = F.struct("rule", (F.col("end") - F.col("length")).alias("start"), "end")
    findings = F.collect_list(F.when(F.col("counts"), finding))
    return offsets_df.groupBy("blob", "rules").agg(findings.alias("findings"))


def update_ledger(
    versions_df: DataFrame,
    ledger_dir: str,
    rules: Sequence[SecretRule] = RULES,
    path_cols: Sequence[str] = ("doc_id",),
) -> int:
    """Scan the (blob, rule version) pairs missing from the ledger and return their count.

    Each blob is read from only one of its locations, identified by `path_cols`, so its copies are never shuffled
    to a single task. The ledger is append-only and each row is self-contained: after a failed run or concurrent
    runs, the next run scans whatever is still missing.
    """
    path_hash = F.xxhash64(*path_cols).alias("place")
    hashed_df = versions_df.select(
        _content_hash().alias("blob"), path_hash, text_or_empty().alias("text")
    )
    blobs_df = hashed_df.groupBy("blob").agg(F.min("place").alias("place"))
    scans_by_blob = read_ledger(versions_df.sparkSession, ledger_dir).groupBy("blob")
    applied_rules_df = scans_by_blob.agg(
        F.flatten(F.collect_set("rules")).alias("seen")
    )
    pending_rules = F.array_except(
        F.lit([rule.version for rule in rules]), F.coalesce("seen", F.array())
    )
    status_df = blobs_df.join(applied_rules_df, "blob", "left").select(
        "blob", "place", pending_rules.alias("rules")
    )
    pending_df = materialize(status_df.filter(F.size("rules") > 0))
    num_pairs = pending_df.agg(F.sum(F.size("rules"))).first()[0] or 0
    if num_pairs:
        new_scans_df = _scan_pending(
            hashed_df.join(pending_df, ["blob", "place"]), list(dict.fromkeys(rules))
        )
        new_scans_df.write.mode("append").parquet(f"{ledger_dir}/{_SCANS}")
    return num_pairs


def find_secrets(
    versions_df: DataFrame,
    ledger_dir: str,
    rules: Sequence[SecretRule] = RULES,
    path_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Update the ledger in `ledger_dir` and add a `secrets` column to every file version.

    `secrets` lists the `kind`, `start` and `end` of each full match, sorted by start and then by position in
    `rules`. Offsets are zero-based code points, end exclusive. A rule's matches are leftmost and non-overlapping,
    and a match that is too short still consumes its text. Findings from rules no longer in `rules` are excluded.

    Null text is treated as empty and has no secrets. Long texts are not truncated. Identical texts, including
    duplicate rows, share their findings regardless of id. Empty input returns no rows. Other columns, null or
    not, pass through.
    """
    update_ledger(versions_df, ledger_dir, rules, path_cols)
    findings_df = read_ledger(versions_df.sparkSession, ledger_dir).select(
        "blob", F.inline("findings")
    )
    rule_position = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule")
    ).cast("int")
    active_findings_df = findings_df.withColumn("order", rule_position).filter(
        F.col("order") > 0
    )

    def to_secret(finding: Column) -> Column:
        kind = F.element_at(F.lit([rule.kind for rule in rules]), finding.order)
        return F.struct(
            kind.alias("kind"), finding.start.alias("start"), finding.end.alias("end")
        )

    secrets = F.transform(
        F.sort_array(F.collect_set(F.struct("start", "order", "end"))), to_secret
    )
    secrets_df = active_findings_df.groupBy("blob").agg(secrets.alias("secrets"))
    return join_lookup(
        versions_df, secrets_df, {"blob": _content_hash()}, secrets=F.array()
    )
