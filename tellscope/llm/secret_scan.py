"""Incremental secret scanning across file versions, deduplicated by content hash.

Each text is identified by its SHA-256 hash, the *blob id*. The ledger is an append-only Parquet
table that records the rule versions applied to each blob and the match offsets; it never stores
the secrets themselves. A scan reads the ledger, processes the missing (blob, rule) pairs, appends
the results, and joins the findings back to all input rows. Ledger rows are self-contained, so
interrupted and concurrent scans are safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellscope.errors import UsageError
from tellscope.functions.text import translate
from tellscope.llm.columns import sanitize_text
from tellscope.llm.secret_rules import RULES, Rule
from tellscope.llm.spans import as_span, find_matches, sort_spans, empty_spans
from tellscope.operators.joins import broadcast_if_small, join_lookup
from tellscope.runtime import materialize
from tellscope.sources import files

LEDGER_SCHEMA = (
    "blob_id binary, rule_versions array<string>, "
    "findings array<struct<rule_version: string, start: int, end: int>>"
)


def scan_secrets(
    versions_df: DataFrame, ledger_path: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Scan `versions_df` for secrets, replacing `text` with `blob_id` and `spans` columns.

    Other columns, such as path and commit, pass through unchanged. Spans are each rule's leftmost
    non-overlapping matches, sorted by start offset and then by order in `rules`. Matches that fail
    confirmation are dropped without a retry. Ledger entries for other rules are ignored.

    Null text is treated as the empty blob and has no spans. Texts are never truncated. Duplicate
    content is scanned once, but every input row is returned. Empty input produces no rows.
    """
    row = F.struct("*").withField("blob_id", F.lit("")).dropFields("text")
    occurrences_df = materialize(versions_df.select(_blob_id(), row.alias("row")))
    _scan_unseen(versions_df, occurrences_df.select("blob_id"), ledger_path, rules)
    kind_by_version = {rule.version: rule.kind for rule in rules}
    spans_df = (
        read_ledger(versions_df.sparkSession, ledger_path)
        .select("blob_id", F.inline("findings"))
        .withColumn("kind", translate(F.col("rule_version"), kind_by_version))
        .filter("kind IS NOT NULL")
        .groupBy("blob_id")
        .agg(F.collect_set(F.struct("kind", "start", "end")).alias("spans"))
    )
    sorted_spans = sort_spans(
        F.coalesce("spans", empty_spans()), [rule.kind for rule in rules]
    )
    output_row = (
        F.col("row")
        .withField("blob_id", F.lower(F.hex("blob_id")))
        .withField("spans", sorted_spans)
    )
    joined_df = join_lookup(occurrences_df, spans_df, ["blob_id"], "left")
    return joined_df.select(output_row.alias("row")).select("row.*")


def update_ledger(
    versions_df: DataFrame, ledger_path: str, rules: Sequence[Rule] = RULES
) -> None:
    """Scan the (blob, rule version) pairs missing from the ledger and append the results."""
    _scan_unseen(versions_df, versions_df.select(_blob_id()), ledger_path, rules)


def find_secret_spans(text: Column | str, rules: Sequence[Rule] = RULES) -> Column:
    """Return the same spans as `scan_secrets` for a text column, without using the ledger."""
    rules_by_version = {rule.version: rule for rule in rules}
    kind_by_version = {version: rule.kind for version, rule in rules_by_version.items()}

    def to_span(match):
        return as_span(
            match.withField("kind", translate(match["kind"], kind_by_version))
        )

    return sort_spans(
        F.transform(
            _find_confirmed_matches(sanitize_text(text), rules_by_version), to_span
        ),
        [*kind_by_version.values()],
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger (one row per blob per scan), or return an empty DataFrame if none exists."""
    if files.exists(spark, ledger_path):
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    return (
        spark.range(0)
        .select(F.from_json(F.lit("{}"), LEDGER_SCHEMA).alias("row"))
        .select("row.*")
    )


def _scan_unseen(
    versions_df: DataFrame,
    blob_ids_df: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule],
) -> None:
    if not rules:
        raise UsageError("a scan needs at least one rule")
    rules_by_version = {rule.version: rule for rule in rules}
    all_versions = F.lit(list(rules_by_version))
    seen_df = (
        read_ledger(versions_df.sparkSession, ledger_path)
        .groupBy("blob_id")
        .agg(F.flatten(F.collect_set("rule_versions")).alias("seen"))
    )
    missing_versions = F.coalesce(F.array_except(all_versions, "seen"), all_versions)
    pending_df, is_small = broadcast_if_small(
        blob_ids_df.distinct()
        .join(seen_df, "blob_id", "left")
        .select("blob_id", missing_versions.alias("rule_versions"))
        .filter(F.size("rule_versions") > 0)
    )

    # When few blobs are pending, broadcast join first to drop scanned texts before the shuffle.
    texts_df = versions_df.select(_blob_id(), sanitize_text("text").alias("text"))
    if is_small:
        blobs_df = texts_df.join(pending_df, "blob_id").dropDuplicates(["blob_id"])
    else:
        blobs_df = texts_df.dropDuplicates(["blob_id"]).join(pending_df, "blob_id")
    scanned_df = blobs_df.select(
        "blob_id",
        "rule_versions",
        _apply_pending_rules(rules_by_version).alias("findings"),
    )
    scanned_df.write.mode("append").parquet(ledger_path)


def _blob_id() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("blob_id")


def _apply_pending_rules(rules_by_version: dict[str, Rule]) -> Column:
    def to_finding(match):
        offsets = (match[name].alias(name) for name in ("start", "end"))
        return F.struct(match["kind"].alias("rule_version"), *offsets)

    def is_pending(version):
        return F.array_contains("rule_versions", version)

    return F.transform(
        _find_confirmed_matches(F.col("text"), rules_by_version, wanted=is_pending),
        to_finding,
    )


def _find_confirmed_matches(
    text: Column, rules_by_version: dict[str, Rule], **options
) -> Column:
    """Return the matches that pass confirmation, with `kind` set to the rule version."""

    def is_confirmed(match):
        checks = {
            version: match["value"].rlike(rule.confirm)
            for version, rule in rules_by_version.items()
            if rule.confirm
        }
        return translate(match["kind"], checks, True)

    patterns = [(version, rule.pattern) for version, rule in rules_by_version.items()]
    return F.filter(find_matches(text, patterns, **options), is_confirmed)
