"""String cleaning shared by every source.

Source keys and codes arrive padded with spaces, tabs, line breaks or no-break
spaces. Spark's plain ``trim`` strips only U+0020, so cleaning names the full
set explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends: space, tab, CR, LF and no-break space.
WHITESPACE = " \t\r\n\u00a0"


def clean(col: Column | str) -> Column:
    """Strip surrounding white space; NULL stays NULL, all-blank becomes empty."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def clean_upper(col: Column | str) -> Column:
    """``upper(clean(col))``: full Unicode upper case, accents kept."""
    return F.upper(clean(col))


def is_present(col: Column | str) -> Column:
    """True when the cleaned text is non-empty, False when blank, NULL for NULL."""
    return F.length(clean(col)) > 0


def is_blank(col: Column | str) -> Column:
    """True when the value is NULL or empty after cleaning (never NULL)."""
    return F.coalesce(~is_present(col), F.lit(True))


def starts_with_any(col: Column, prefixes: tuple[str, ...]) -> Column:
    """NULL-propagating OR of ``LIKE 'p%'`` tests."""
    return _any([col.startswith(p) for p in prefixes])


def contains_any(col: Column, parts: tuple[str, ...]) -> Column:
    """NULL-propagating OR of ``LIKE '%p%'`` tests."""
    return _any([col.contains(p) for p in parts])


def _any(tests: list[Column]) -> Column:
    if not tests:
        return F.lit(False)
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out
