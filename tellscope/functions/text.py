"""Helpers for cleaning strings and mapping values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def strip_to_null(text: Column | str) -> Column:
    """Strip surrounding whitespace, returning null if the result is empty."""
    return F.nullif(strip(text), F.lit(""))


def translate(key: Column, mapping: Mapping, default=None) -> Column:
    """Look up `key` in a small, static `mapping` whose values are literals or columns."""
    cases = None
    for match, value in mapping.items():
        cases = (F if cases is None else cases).when(key == match, value)
    return F.lit(default) if cases is None else cases.otherwise(default)


def quoted(name: str) -> str:
    """Backtick-quote an externally supplied column name, which may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"
