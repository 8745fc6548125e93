"""Line-level quality filtering: remove non-prose lines, then decide whether to keep the document.

The rules follow the line-wise corrections of C4 (Raffel et al., 2020) and RefinedWeb (Penedo
et al., 2023). Each document is evaluated independently, so no shuffle is needed.
"""

from collections.abc import Callable, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellscope.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, mix64
from tellscope.llm.columns import bind_once, with_derived_columns, sanitize_text
from tellscope.llm.shingles import hash_windows, split_words
from tellscope.llm.udfs import map_texts

MAX_LOSS = 0.4
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
MIN_WRAP_WIDTH = 30

# Phrases that mark a line as website boilerplate rather than content.
# License statements are deliberately not listed because downstream steps may need them.
BOILERPLATE_PHRASES = (
    "accept (all )?cookies",
    "add to (cart|basket)",
    "back to top",
    "click here",
    "cookie (policy|settings)",
    "copyright (© )?[0-9]{4}",
    "enable javascript",
    "follow us on",
    "lorem ipsum",
    "privacy policy",
    "share on (facebook|twitter)",
    "share this (article|page)",
    "share this post",
    "(sign|log) in to comment",
    "(sign|log) in to continue",
    "sign up (for|to) our",
    "skip to (main )?content",
    "subscribe to our",
    "terms and conditions",
    "terms of (use|service)",
    "uses? cookies",
)

_HAS_WORD = r"[^\x20\x09-\x0D]"
_SYMBOL = "[#*$%&|<>]"
_CHUNK_BYTES = 2 << 20


def _exceeds_match_ratio(line: Column, pattern: str, share: float) -> Column:
    """Return whether matches of `pattern` cover more than `share` of the line's characters."""
    unmatched_length = F.length(F.regexp_replace(line, pattern, ""))
    return line.rlike(pattern) & (unmatched_length < (1 - share) * F.length(line))


def _is_boilerplate(line: Column, share: float = 0.08) -> Column:
    """Return whether a boilerplate phrase or leading copyright notice exceeds `share` of `line`."""
    length_threshold = share * F.length(line)

    def has_long_match(pattern):
        matches = F.regexp_extract_all(line, F.lit(pattern), 0)
        return F.exists(matches, lambda match: F.length(match) > length_threshold)

    # No phrase is longer than its pattern, so skip the search when none could exceed the threshold.
    can_exceed_threshold = length_threshold < max(map(len, BOILERPLATE_PHRASES))
    phrase_pattern = rf"(?i)(?<![a-z])(?:{'|'.join(BOILERPLATE_PHRASES)})\b"
    return (can_exceed_threshold & has_long_match(phrase_pattern)) | has_long_match(
        r"^\s*(?:©[^.]*|(?i:read more)\W*$)"
    )


def _is_unpunctuated(line: Column) -> Column:
    """Return whether the line has no sentence terminator.

    ASCII punctuation only counts at the end of a word, because it also appears inside numbers.
    """
    sentence_end_pattern = r"[.!?…][\p{Pe}\p{Pf}\p{Pi}\x22\x27]*+(?:\s|$)|:\s*+$"
    return ~(line.rlike(sentence_end_pattern) | line.rlike(_non_ascii_terminators()))


@cache
def _non_ascii_terminators() -> str:
    """Build a regex for non-ASCII sentence terminators, including the Tibetan shad.

    It also matches any Thai or Lao character, since those scripts do not use terminators.
    """
    terminators = regex.findall(
        r"\p{Sentence_Terminal}", "".join(map(chr, range(0x80, 0x20000)))
    )
    return rf"(?=[^\x00-\x7F])[{''.join(terminators)}།\p{{IsThai}}\p{{IsLao}}]"


LINE_RULES: Mapping[str, Callable[[Column], Column]] = {
    "navigation": lambda line: _exceeds_match_ratio(line, r" [|·›>](?: |$)", 0.08),
    "boilerplate": _is_boilerplate,
    "symbols": lambda line: _exceeds_match_ratio(line, r"[#*$%&|<>{}~^]", 0.15),
    "shouting": lambda line: ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}\S?[!?]{2}"),
    "unpunctuated": _is_unpunctuated,
    "stutter": lambda line: _exceeds_match_ratio(line, r"( \S++)\1\1\1++", 0.4),
}


def evaluate_quality(
    documents: DataFrame,
    *,
    max_loss: float = MAX_LOSS,
    rules: Mapping[str, Callable[[Column], Column]] = LINE_RULES,
    min_wrap_width: int = MIN_WRAP_WIDTH,
) -> DataFrame:
    """Add quality metrics for `text`, the cleaned text and a `kept` flag.

    Words are split on ASCII whitespace and lines on line feeds. These metrics are computed on the
    input text: n_words, word_chars (code points in words), n_symbols, n_dup_lines (non-blank lines
    that duplicate an earlier line) and n_repeat_words (words covered by repeated 5-grams).
    base_failed is true if there are fewer than 10 words or over 20% are in repeated 5-grams.

    clean_text excludes lines that fail any of `rules`, and line_faults lists the rules that removed
    a line. lost_share is the fraction of line characters removed. A document is `kept` unless
    base_failed is true or lost_share exceeds `max_loss`. Values exactly at a threshold pass.

    Under the default rules, a line fails if navigation separators or a boilerplate phrase cover
    over 8% of it, symbols over 15% or a consecutively repeated word over 40%, if it is all caps
    with repeated ! or ?, or if it has no sentence terminator. Hard-wrapped lines are exempt from
    the last rule if they continue, possibly through other wrapped lines, into a passing line. A
    line counts as wrapped if appending the next line's first word would make it longer than both
    `min_wrap_width` and 80% of the next line.

    Null text is treated as empty: its metrics are 0 and it is not kept. Blank lines are preserved,
    and long texts and lines are never truncated. Duplicate rows get the same result, other columns
    pass through, and empty input produces empty output.
    """
    word_metrics_schema = (
        "struct<n_words: long, word_chars: long, n_repeat_words: long>"
    )
    metrics_struct = F.struct(
        map_texts("text", _measure_words, word_metrics_schema, _CHUNK_BYTES).alias(
            "words"
        ),
        F.regexp_count(sanitize_text("text"), F.lit(_SYMBOL))
        .cast("long")
        .alias("symbols"),
        _clean_lines(sanitize_text("text"), rules, min_wrap_width).alias("lines"),
    )

    def build_columns(metrics):
        word_metrics = metrics["words"]
        line_metrics = metrics["lines"]
        is_repetitive = (
            100 * word_metrics["n_repeat_words"]
            > MAX_REPEATED_PERCENT * word_metrics["n_words"]
        )
        base_failed = (word_metrics["n_words"] < MIN_WORDS) | is_repetitive
        return {
            "n_words": word_metrics["n_words"],
            "word_chars": word_metrics["word_chars"],
            "n_symbols": metrics["symbols"],
            "n_dup_lines": line_metrics["repeated"],
            "n_repeat_words": word_metrics["n_repeat_words"],
            "base_failed": base_failed,
            "kept": ~base_failed & (line_metrics["lost_share"] <= max_loss),
            "lost_share": line_metrics["lost_share"],
            "line_faults": line_metrics["faults"],
            "clean_text": line_metrics["text"],
        }

    return with_derived_columns(documents, metrics_struct, build_columns)


def _clean_lines(
    text: Column, rules: Mapping[str, Callable[[Column], Column]], min_wrap_width: int
) -> Column:
    def apply_rules(line):
        failed_rule = F.when(~line.rlike(_HAS_WORD), F.lit(None).cast("string"))
        for name, predicate in rules.items():
            failed_rule = failed_rule.when(predicate(line), name)
        return F.struct(line.alias("text"), failed_rule.alias("fault"))

    def count_chars(lines):
        return F.aggregate(
            lines["text"], F.lit(0), lambda total, line: total + F.length(line)
        )

    def summarize(lines):
        non_blank_lines = F.filter(lines["text"], lambda line: line.rlike(_HAS_WORD))
        passed_lines = F.filter(lines, lambda line: line["fault"].isNull())
        failed_lines = F.filter(lines, lambda line: line["fault"].isNotNull())
        return F.struct(
            (F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines)))
            .cast("long")
            .alias("repeated"),
            (
                count_chars(failed_lines) / F.greatest(count_chars(lines), F.lit(1))
            ).alias("lost_share"),
            F.array_sort(F.array_distinct(failed_lines["fault"])).alias("faults"),
            F.array_join(passed_lines["text"], "\n").alias("text"),
        )

    checked_lines = F.transform(F.split(text, "\n"), apply_rules)
    return bind_once(
        bind_once(
            checked_lines, lambda lines: _exempt_wrapped_lines(lines, min_wrap_width)
        ),
        summarize,
    )


def _exempt_wrapped_lines(lines: Column, min_wrap_width: int) -> Column:
    """Clear `fault` on lines that lack a sentence terminator only because of hard wrapping.

    Each line is encoded as one character: p for prose, w for wrapped, x for anything else. In the
    reversed string, runs of w that follow a p are exempted. This takes a single pass no matter how
    many lines a sentence spans.
    """

    def classify_line(line, index):
        next_line = F.get(lines, index + 1)["text"]
        width = (
            F.length(line["text"])
            + 1
            + F.length(F.regexp_extract(next_line, r"\S+", 0))
        )
        is_wrapped = (width > min_wrap_width) & (5 * width > 4 * F.length(next_line))
        return (
            F.when(line["fault"].isNull() & line["text"].rlike(_HAS_WORD), "p")
            .when((line["fault"] == "unpunctuated") & is_wrapped, "w")
            .otherwise("x")
        )

    def apply_exemption(line, label):
        return line.withField("fault", F.when(label != "p", line["fault"]))

    reversed_labels = F.reverse(F.array_join(F.transform(lines, classify_line), ""))
    resolved_labels = F.split(
        F.reverse(F.regexp_replace(reversed_labels, r"(?:(?<=p)|\G(?!^))w", "p")), ""
    )
    has_unpunctuated_lines = F.array_contains(lines["fault"], "unpunctuated")
    return F.when(
        has_unpunctuated_lines, F.zip_with(lines, resolved_labels, apply_exemption)
    ).otherwise(lines)


def _measure_words(texts: pa.Array) -> pa.Array:
    words, word_counts = split_words(texts)
    char_counts = np.diff(
        sizes_to_offsets(np.asarray(pc.utf8_length(words)))[
            sizes_to_offsets(word_counts)
        ]
    )

    ngram_hashes, ngram_counts = hash_windows(words, word_counts, REPEAT_WINDOW)
    ngram_hashes += np.repeat(
        mix64(np.arange(len(texts), dtype=np.uint64)), ngram_counts
    )
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    duplicate_indices = np.flatnonzero(
        pc.is_in(pa.array(ngram_hashes), pa.array(duplicate_hashes))
    )
    text_indices = sizes_to_segment_ids(ngram_counts)[duplicate_indices]
    # Count each repeated n-gram's words only up to the next one, so overlaps are counted once.
    # Offset each text by one window so that n-grams from adjacent texts never overlap.
    gaps = np.diff(
        duplicate_indices + REPEAT_WINDOW * text_indices, append=np.iinfo(np.int64).max
    )
    repeated_word_counts = np.bincount(
        text_indices, np.minimum(gaps, REPEAT_WINDOW), len(texts)
    ).astype(np.int64)
    return pa.StructArray.from_arrays(
        [word_counts, char_counts, repeated_word_counts],
        ["n_words", "word_chars", "n_repeat_words"],
    )
