"""Where patterns match in a text, and replacing those places, with built-in functions alone.

A span is a struct of `kind`, `start` and `end`, in code points from 0 with the end excluded. The
work for one text grows about linearly with its length and its number of matches.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellscope.llm.columns import bind_once

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

_CONTEXT_CHARACTERS = 40
_UTF32_BOM = b"\x00\x00\xfe\xff"


def empty_spans() -> Column:
    """An empty list of spans."""
    return F.array().cast(SPANS_SCHEMA)


def as_span(match: Column) -> Column:
    """A match without its text and context."""
    return F.struct(*(match[field].alias(field) for field in ("kind", "start", "end")))


def find_matches(
    text: Column,
    patterns: Iterable[tuple[str, str]],
    wanted: Callable[[str], Column] = lambda kind: F.lit(True),
) -> Column:
    """The leftmost non-overlapping matches of each (kind, pattern) for which `wanted(kind)` holds.

    A match is a span with its `value`, and the nearest text `before` and `after` it as far as the
    pattern's neighbouring matches. No pattern may match the empty string.
    """
    scans = (
        F.when(
            wanted(kind) & text.rlike(pattern),
            F.struct(
                F.lit(kind).alias("kind"),
                F.regexp_extract_all(text, F.lit(pattern), 0).alias("values"),
                F.split(text, pattern).alias("gaps"),
            ),
        )
        for kind, pattern in patterns
    )
    return F.flatten(
        F.transform(F.array_compact(F.array(*scans)), _compute_match_spans)
    )


def remove_nested_spans(spans: Column) -> Column:
    """The spans that no other covers, by start, each with `covered`, where the one before ends.

    Of spans over the same characters, the first in `spans` stays.
    """

    def sort_key(span, index):
        return F.struct(span["start"], -span["end"], index, span.alias("span"))

    def sweep(ordered):
        def mark(reach):
            before = F.transform(
                ordered,
                lambda span, at: span.withField(
                    "covered", F.coalesce(F.get(reach, at - 1), F.lit(0))
                ),
            )
            return F.filter(before, lambda span: span["end"] > span["covered"])

        return bind_once(
            _prefix_scan(ordered["end"], F.size(ordered), F.greatest), mark
        )

    return bind_once(F.sort_array(F.transform(spans, sort_key))["span"], sweep)


def mask_spans(text: Column, spans: Column) -> Column:
    """`text` with a tag such as [EMAIL] in place of each span; overlapping spans all disappear."""

    def rewrite(held):
        # Slicing a string costs its length each time; slicing fixed-width bytes does not.
        def between(start, end):
            wide = F.substring(
                held["wide"], 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(_UTF32_BOM), wide), "UTF-32")

        def up_to_tag(span):
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.concat(between(span["covered"], span["start"]), tag)

        head = F.array_join(F.transform(held["spans"], up_to_tag), "")
        return F.concat(
            head, between(F.array_max(held["spans"]["end"]), F.length(text))
        )

    held = F.struct(
        F.encode(text, "UTF-32").alias("wide"),
        remove_nested_spans(spans).alias("spans"),
    )
    return F.when(F.size(spans) > 0, bind_once(held, rewrite)).otherwise(text)


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """`spans` by start, then by the place of their kind in `kinds`, then by end."""

    def sort_key(span):
        place = F.array_position(F.lit(list(kinds)), span["kind"])
        return F.struct(span["start"], place, span.alias("span"))

    return F.sort_array(F.transform(spans, sort_key))["span"]


def format_spans(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(parts, ",")


def _compute_match_spans(scan: Column) -> Column:
    values, gaps = scan["values"], scan["gaps"]
    strides = F.transform(
        values, lambda value, at: F.length(gaps[at]) + F.length(value)
    )
    return F.transform(
        _prefix_scan(strides, F.size(values), lambda left, right: left + right),
        lambda end, at: F.struct(
            scan["kind"].alias("kind"),
            (end - F.length(values[at])).alias("start"),
            end.alias("end"),
            values[at].alias("value"),
            F.right(gaps[at], F.lit(_CONTEXT_CHARACTERS)).alias("before"),
            F.left(gaps[at + 1], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
        ),
    )


def _prefix_scan(
    numbers: Column, count: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Running sums or maxima of `count` non-negative numbers, in log2(count) sweeps."""

    def sweep(partial, power):
        back = F.pow(F.lit(2), power).cast("int")
        return F.transform(
            partial,
            lambda own, at: combine(
                own, F.coalesce(F.get(partial, at - back), F.lit(0))
            ),
        )

    powers = F.sequence(F.lit(0), F.log2(F.greatest(count, F.lit(1))).cast("int"))
    return F.aggregate(powers, numbers.cast("array<int>"), sweep)
