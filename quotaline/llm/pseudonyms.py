"""Format-preserving pseudonyms for personal data in texts.

E-mail addresses, card, phone and identity numbers, IPv4 addresses and dates are
found by pattern, validated, and replaced by a keyed permutation within their own
format (a Feistel network). A value gets the same pseudonym wherever it occurs, so
documents stay linked, and different values get different ones. Everything is a
Spark expression: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaline.llm.text import let

ROUNDS = 8
#: Dates from 1800-01-01 to 2199-12-31 are 146097 days: 189 times 773.
FIRST_DAY, DAY_FACTORS = "1800-01-01", (189, 773)

# A host name has at most 127 labels; the pattern's repeats are bounded, as Java's matcher recurses for each.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,126}"
IPV4 = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)"
# In a timestamp the date alone is replaced.
DATE = r"(?<![\w-])(?:1[89]|2[01])\d\d-\d\d-\d\d(?:(?=T\d\d:?\d\d)|(?![\w-]))"
DAY_FIRST = "|".join(
    rf"(?<![\w./-])(?:0?[1-9]|[12]\d|3[01]){mark}(?:0?[1-9]|1[0-2]){mark}(?:1[89]|2[01])\d\d(?![\w/-]|\.\d)" for mark in (r"\.", "/", "-")
)
# Whole, or in the groups printed on cards, so that a number beside it is not taken for a part of it.
CARD = r"(?<!\w)(?<!\d-)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w|-\d)"
PHONE = r"(?<![\w+])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
# Where a country's numbers have one length, a number that follows is not taken for a part.
_DIGIT = r"(?:[ ./-]?\(?\d\)?)"
ABROAD = rf"(?<![\w+])\+(?:(?:3[34](?: ?\(0\))?{_DIGIT}{{9}}|44(?: ?\(0\))?{_DIGIT}{{10}})(?!\w)|[1-9]{_DIGIT}{{7,14}}(?!\w))"
SOCIAL = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
PERSONAL = "|".join(f"(?:{p})" for p in (EMAIL, IPV4, DATE, DAY_FIRST, PHONE, ABROAD, SOCIAL, CARD))


def _pad(key: str, turn: Column, half: Column) -> Column:
    """128 hexadecimal digits that depend on the key, the round and one half of the value."""
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), half), 512)


def permuted_text(value: Column, key: str) -> Column:
    """``value`` with its ASCII letters and digits permuted; each keeps its kind, other characters stay.

    Each round shifts the characters of one half by amounts that follow from the
    other half, so the result can be undone with the key and no two values meet.
    """

    def shifted(half: Column, pad: Column) -> Column:
        def move(c: Column, i: Column) -> Column:
            by = F.conv(F.substring(pad, i % 32 * 4 + 1, F.lit(4)), 16, 10).cast("int")
            turned = lambda first, size: F.char(F.lit(first) + (F.ascii(c) - first + by) % size)
            return (
                F.when(c.between("0", "9"), turned(48, 10))
                .when(c.between("a", "z"), turned(97, 26))
                .when(c.between("A", "Z"), turned(65, 26))
                .otherwise(c)
            )

        return F.when(half == "", "").otherwise(F.array_join(F.transform(F.split(half, ""), move), ""))

    middle = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), middle).alias("a"), F.substring(value, middle + 1, F.length(value)).alias("b"))
    turn = lambda s, i: F.struct(s["b"].alias("a"), shifted(s["a"], _pad(key, i, s["b"])).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def _permuted_pair(x: Column, y: Column, sizes: tuple[int, int], key: str) -> Column:
    """A keyed permutation of the pairs with 0 <= x < sizes[0] and 0 <= y < sizes[1]."""
    moved = lambda value, size, i, other: (value + F.conv(F.substring(_pad(key, i, other.cast("string")), 1, 8), 16, 10).cast("long")) % size
    turn = lambda s, i: F.when(i % 2 == 0, F.struct(moved(s["x"], sizes[0], i, s["y"]).alias("x"), s["y"].alias("y"))).otherwise(
        F.struct(s["x"].alias("x"), moved(s["y"], sizes[1], i, s["x"]).alias("y"))
    )
    start = F.struct(x.cast("long").alias("x"), y.cast("long").alias("y"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _poured(digits: Column, template: Column) -> Column:
    """``template`` with its digits replaced, in order, by ``digits``."""
    step = lambda s, c: F.when(
        c.between("0", "9"), F.struct(F.concat(s["out"], F.substring(digits, s["used"] + 1, F.lit(1))).alias("out"), (s["used"] + 1).alias("used"))
    ).otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["used"].alias("used")))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("used"))
    return F.aggregate(F.split(template, ""), start, step, lambda s: s["out"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _is_card(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _card(value: Column, key: str) -> Column:
    """A card number with a valid check digit gets another one with a valid check digit."""

    def numbered(digits: Column) -> Column:
        payload = permuted_text(F.substring(digits, F.lit(1), F.length(digits) - 1), f"{key}|card")
        return let(payload, lambda p: _poured(F.concat(p, _check_digit(p)), value))

    return let(_digits(value), lambda d: F.when(_is_card(d), numbered(d)).otherwise(value))


def _check_digit(payload: Column) -> Column:
    """The digit that completes ``payload`` to a number with a valid Luhn sum."""
    # Of the ten candidates exactly one passes.
    candidates = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: d.cast("string"))
    return F.element_at(F.filter(candidates, lambda d: _is_card(F.concat(payload, d))), 1)


def _phone(value: Column, key: str) -> Column:
    """The country code and the first digit of the area code stay; the other nine digits are permuted."""
    spoken = let(
        _digits(value),
        lambda d: F.concat(F.substring(d, F.lit(1), F.length(d) - 9), permuted_text(F.right(d, F.lit(9)), f"{key}|phone")),
    )
    return let(spoken, lambda d: _poured(d, value))


def _abroad(value: Column, key: str) -> Column:
    """The first two digits, which begin the country code, and a ``(0)`` stay; the others are permuted."""
    template = F.replace(value, F.lit("(0)"), F.lit("(o)"))
    spoken = let(
        _digits(template), lambda d: F.concat(F.substring(d, F.lit(1), F.lit(2)), permuted_text(F.substring(d, F.lit(3), F.length(d)), f"{key}|phone"))
    )
    return F.replace(let(spoken, lambda d: _poured(d, template)), F.lit("(o)"), F.lit("(0)"))


def _address(value: Column, key: str) -> Column:
    def joined(parts: Column) -> Column:
        x, y = parts[0].cast("int") * 256 + parts[1].cast("int"), parts[2].cast("int") * 256 + parts[3].cast("int")
        pair = _permuted_pair(x, y, (65536, 65536), f"{key}|ip")
        octet = lambda n: n.cast("long").cast("string")
        return let(pair, lambda p: F.concat_ws(".", octet(F.floor(p["x"] / 256)), octet(p["x"] % 256), octet(F.floor(p["y"] / 256)), octet(p["y"] % 256)))

    return let(F.split(value, r"\."), joined)


def _date(value: Column, key: str) -> Column:
    """A real date gets another real date; 30 February stays as it is."""
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.to_date(F.lit(FIRST_DAY)))
    rows, columns = DAY_FACTORS
    pair = _permuted_pair(F.floor(day / columns), day % columns, (rows, columns), f"{key}|date")
    number = let(pair, lambda p: (p["x"] * columns + p["y"]).cast("int"))
    moved = F.date_format(F.date_add(F.to_date(F.lit(FIRST_DAY)), number), "yyyy-MM-dd")
    return F.when(day.isNotNull(), moved).otherwise(value)


def _day_first(value: Column, key: str) -> Column:
    """A day-first date gets the same day as its ISO form, with its own mark, and leading zeros if it is written in full."""

    def written(iso: Column) -> Column:
        part = lambda start: F.when(F.length(value) == 10, F.substring(iso, start, 2)).otherwise(F.substring(iso, start, 2).cast("int").cast("string"))
        mark = F.regexp_substr(value, F.lit("[./-]"))
        return F.concat(part(9), mark, part(6), mark, F.substring(iso, 1, 4))

    parts = F.split(value, "[./-]")
    day = F.concat_ws("-", parts[2], F.lpad(parts[1], 2, "0"), F.lpad(parts[0], 2, "0"))
    return let(day, lambda d: let(_date(d, key), lambda moved: F.when(moved == d, value).otherwise(written(moved))))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found by :data:`PERSONAL`; an invalid number or date stays."""
    name = F.substring_index(value, "@", 1)
    return (
        F.when(value.contains("@"), F.concat(permuted_text(name, f"{key}|mail"), F.substring(value, F.length(name) + 1, F.length(value))))
        .when(value.rlike(f"^{DATE}$"), _date(value, key))
        .when(value.rlike(f"^(?:{DAY_FIRST})$"), _day_first(value, key))
        .when(value.rlike(f"^{IPV4}$"), _address(value, key))
        .when(value.rlike(f"^{PHONE}$"), _phone(value, key))
        .when(value.startswith("+"), _abroad(value, key))
        .when(value.rlike(f"^{SOCIAL}$"), permuted_text(value, f"{key}|id"))
        .otherwise(_card(value, key))
    )


def pseudonymised(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_column`` replaced; rows and other columns stay.

    Adds ``n_replaced``, the number of values replaced, over any column of that name.
    A NULL text stays NULL and an empty one empty, both with none replaced. ``key``
    decides the pseudonyms: with the same key they agree across tables and runs.
    """
    text = F.col(text_column)
    found = F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    changed = F.transform(found, lambda value: pseudonym(value, key))

    def rebuilt(names: Column) -> Column:
        # One piece of text more than values: the last piece is followed by nothing.
        pieces = F.zip_with(F.split(text, PERSONAL), names, lambda piece, name: F.concat(piece, F.coalesce(name, F.lit(""))))
        moved = F.filter(F.zip_with(names, found, lambda name, value: name != value), lambda differs: differs)
        return F.struct(F.array_join(pieces, "").alias("text"), F.size(moved).alias("n"))

    result = F.when(text.rlike(PERSONAL), let(changed, rebuilt)).otherwise(F.struct(text.alias("text"), F.lit(0).alias("n")))
    done = docs.withColumn("n_replaced", result)
    return done.withColumns({text_column: F.col("n_replaced.text"), "n_replaced": F.col("n_replaced.n")})
