"""Typed parsing and arithmetic: dates, exact money and the attainment ratio."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quotaline.functions.text import clean

# Exact money and quantity type of every amount column.
MONEY = DecimalType(38, 9)

# For sums and differences of money, which in the full type would lose their last digit.
AMOUNT = DecimalType(28, 9)

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_SCALE = 1_000_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_iso_date(col: Column | str) -> Column:
    """Cleaned text as a date when it is exactly ``YYYY-MM-DD`` and a real day, else NULL.

    Spreadsheet serial numbers, slashes and impossible days give NULL; nothing raises.
    """
    text = clean(_c(col))
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def parse_plain_decimal(col: Column | str) -> Column:
    """Cleaned text as ``decimal(38,9)`` when it is a plain signed decimal, else NULL.

    Thousands separators, exponents and words give NULL, as do values too large
    for the type. Extra fraction digits round half away from zero.
    """
    text = clean(_c(col))
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(MONEY))


def month_of(col: Column | str) -> Column:
    """First day of the date's calendar month, as a date."""
    return F.trunc(_c(col), "month")


def zero_if_null(col: Column | str) -> Column:
    return F.coalesce(_c(col), F.lit(0).cast(MONEY))


def money_sum(col: Column | str) -> Column:
    """Sum with NULL counted as 0 and an empty input giving 0."""
    return zero_if_null(F.sum(zero_if_null(col)).cast(MONEY))


def ratio(numerator: str, denominator: str) -> Column:
    """``numerator / denominator`` (two decimal columns) rounded half away from zero to 9 decimals.

    NULL when the denominator is 0 or NULL, or the numerator is NULL; never an
    error. Spark's decimal division keeps at most 14 fraction digits, which can
    round twice, so the ratio is computed on unscaled integers with an exact
    remainder test. Operands must be below 10^19 and the ratio below 10^28 in magnitude.
    """
    a = f"CAST(CAST(`{numerator}` AS DECIMAL(28, 9)) * {_SCALE} AS DECIMAL(38, 0))"
    q = f"CAST(CAST(`{denominator}` AS DECIMAL(28, 9)) * {_SCALE} AS DECIMAL(38, 0))"
    n = f"CAST({a} * {_SCALE} AS DECIMAL(38, 0))"
    # ratio x 10^9, truncated, then moved one unit away from zero when the remainder is at least half.
    whole = f"CAST(({n} - {n} % {q}) / {q} AS DECIMAL(38, 0))"
    away = f"CASE WHEN abs({n} % {q}) * 2 >= abs({q}) THEN CAST(signum({n}) * signum({q}) AS DECIMAL(1, 0)) ELSE 0 END"
    r = f"CAST({whole} + {away} AS DECIMAL(38, 0))"
    # Split into integer and fraction digits so no product needs more than 38 digits.
    frac = f"({r} % {_SCALE})"
    integer = f"CAST(({r} - {frac}) / {_SCALE} AS DECIMAL(28, 0))"
    sql = f"CASE WHEN {q} <> 0 THEN CAST({integer} + CAST({frac} AS DECIMAL(9, 0)) * 0.000000001BD AS DECIMAL(38, 9)) END"
    return F.expr(sql)


def proportion(amount: str, part: str, whole: str) -> Column:
    """``amount * part / whole`` (decimal columns, the last two above 0) rounded half away from zero to 9 decimals.

    Computed exactly: whole multiples first, then the remainder. ``part`` and ``whole`` must be below 10^10.
    """
    unscaled = lambda c: f"CAST(CAST({c} AS DECIMAL(28, 9)) * {_SCALE} AS DECIMAL(38, 0))"
    a, b, c = f"abs({unscaled(amount)})", unscaled(part), unscaled(whole)
    over = lambda n, d: f"CAST(({n} - {n} % {d}) / {d} AS DECIMAL(38, 0))"
    rest = f"CAST(({a} % {c}) * {b} AS DECIMAL(38, 0))"
    up = f"CASE WHEN ({rest} % {c}) * 2 >= {c} THEN 1 ELSE 0 END"
    total = f"CAST({over(a, c)} * {b} AS DECIMAL(38, 0)) + {over(rest, c)} + {up}"
    return F.expr(f"CAST(CAST(sign({amount}) AS DECIMAL(1, 0)) * CAST({total} AS DECIMAL(28, 0)) AS DECIMAL(28, 0))") * F.expr("0.000000001BD")
