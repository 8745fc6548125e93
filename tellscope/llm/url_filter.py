"""Allow or block pages using host and path rules, without joining pages to rules.

A URL has one candidate key per rule *shape*: a verdict, a host label count and a path length. A
Bloom filter cascade is built over the rule keys with all pages' candidate keys as its universe, so
it identifies the keys that match a rule with no false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellscope.errors import DataCheckError, UsageError
from tellscope.llm.bloom_cascade import build_cascade, filter_listed_keys
from tellscope.llm.columns import (
    bind_once,
    with_derived_columns,
    with_pushdown_barrier,
    lower_ascii,
    sanitize_text,
)
from tellscope.runtime import collect_bounded

RULE_ACTIONS = ("allow", "block")
MAX_RULE_SHAPES = 10_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = "allow", **cascade_settings
) -> DataFrame:
    """Add the `host` and `path` parsed from `url`, the matching `rule` and the `verdict`.

    Each rule has a host, a path (empty or starting with a slash) and a verdict (allow or block).
    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest match (host plus path) takes precedence; ties prefer block, then the longer host. If no
    rule matches, the verdict is `default`. The host runs from the first `://` to the next `/`, `?`
    or `#` and is ASCII-lowercased. The path runs from there to the next `?` or `#`.

    A URL that is null or lacks `://` gets an empty host and path and matches no rule. URLs are
    never truncated. Duplicate rules have no extra effect, a null rule path is treated as empty, and
    any other invalid rule raises `DataCheckError`. Duplicate pages are all evaluated, other columns
    pass through, and either table may be empty.
    """
    if default not in RULE_ACTIONS:
        raise UsageError(f"the default verdict must be one of {RULE_ACTIONS}")
    rules = _validate_rules(rules)
    url = sanitize_text("url")
    parsed = pages.withColumns(
        {
            "host": lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    parsed, keys_col = with_pushdown_barrier(
        parsed, _keys_by_precedence(_collect_rule_shapes(rules))
    )
    cascade = build_cascade(
        rules.select(_rule_key("verdict", "host", "path").alias("key")),
        parsed.select(F.explode(keys_col).alias("key")),
        **cascade_settings,
    )

    def resolve_verdict(matched_keys):
        best_match = F.split(F.get(matched_keys, 0), " ", 2)
        return {
            "rule": best_match[1],
            "verdict": F.coalesce(best_match[0], F.lit(default)),
        }

    return with_derived_columns(
        parsed, filter_listed_keys(cascade, F.col(keys_col)), resolve_verdict
    ).drop(keys_col)


def _validate_rules(rules: DataFrame) -> DataFrame:
    rules = rules.select(
        lower_ascii(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    )
    is_valid = F.col("host").rlike(r"^[^/]+\z") & F.col("path").rlike(r"^(?:/|\z)")
    is_valid &= F.coalesce(F.col("verdict").isin(*RULE_ACTIONS), F.lit(False))
    if invalid_rule := rules.filter(~is_valid).first():
        raise DataCheckError(f"not a url rule: {invalid_rule}")
    return rules


def _rule_key(verdict: Column | str, host: Column | str, path: Column | str) -> Column:
    return F.concat(verdict, F.lit(" "), host, path)


def _collect_rule_shapes(rules: DataFrame) -> Column:
    shape = F.struct(
        "verdict",
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("characters"),
    )
    shapes = rules.select(F.to_json(shape)).distinct()
    shapes_json = ",".join(
        row[0] for row in collect_bounded(shapes, MAX_RULE_SHAPES, "rule shapes")
    )
    return F.from_json(
        F.lit(f"[{shapes_json}]"),
        "array<struct<verdict: string, labels: int, characters: int>>",
    )


def _keys_by_precedence(shapes: Column) -> Column:
    """Return the candidate rule keys for a page's host and path, highest precedence first."""

    def build_keys(page):
        def build_candidate(shape):
            host = F.call_function(
                "substring_index", page["host"], F.lit("."), -shape["labels"]
            )
            key = _rule_key(
                shape["verdict"], host, F.left(page["path"], shape["characters"])
            )
            is_block = shape["verdict"] == "block"
            return F.struct(F.length(key), is_block, F.length(host), key.alias("key"))

        return F.sort_array(F.transform(shapes, build_candidate), asc=False)["key"]

    return bind_once(F.struct("host", "path"), build_keys)
