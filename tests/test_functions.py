"""Cleaning, parsing, ratio and rule functions on small rows built here, odd values included."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotaline.config import ErpARules, ErpBRules
from quotaline.functions import rules as R
from quotaline.functions.text import WHITESPACE, clean, clean_upper, is_blank, is_present
from quotaline.functions.values import month_of, parse_iso_date, parse_plain_decimal, ratio


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_clean_strips_the_full_whitespace_set(spark):
    values = [" a ", "\ta\n", " a\r", "a b", "   ", "", None, " \t"]
    got = [r[0] for r in one_col(spark, values).select(clean("x")).collect()]
    assert got == ["a", "a", "a", "a b", "", "", None, ""]


def test_clean_is_idempotent(spark):
    values = ["  x\t ", "y", None]
    once = one_col(spark, values).select(clean("x").alias("x"))
    assert once.select(clean("x")).collect() == once.collect()


def test_presence_is_three_valued(spark):
    rows = one_col(spark, [" 1 ", " ", "", None]).select(is_present("x"), is_blank("x")).collect()
    assert [tuple(r) for r in rows] == [(True, False), (False, True), (False, True), (None, True)]


def test_upper_keeps_accents(spark):
    got = one_col(spark, [" ñandú ç "]).select(clean_upper("x")).first()[0]
    assert got == "ÑANDÚ Ç"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2026-01-01", "2026-01-01"),
        (" 2026-03-15\t", "2026-03-15"),
        ("2026-02-30", None),
        ("2026/01/01", None),
        ("46023", None),
        ("2026-1-01", None),
        ("", None),
        (None, None),
    ],
)
def test_iso_dates(spark, text, expected):
    got = one_col(spark, [text]).select(parse_iso_date("x")).first()[0]
    assert (got.isoformat() if got else None) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1250", "1250"),
        (" -12.5 ", "-12.5"),
        ("+3", "3"),
        ("-0", "0"),
        ("0.0000000005", "0.000000001"),
        ("-0.0000000005", "-0.000000001"),
        ("1,250.00", None),
        ("1e5", None),
        ("n/a", None),
        (".5", None),
        ("5.", None),
        ("", None),
        (None, None),
        ("1" * 40, None),
    ],
)
def test_plain_decimals(spark, text, expected):
    got = one_col(spark, [text]).select(parse_plain_decimal("x")).first()[0]
    assert got == (Decimal(expected) if expected is not None else None)


def _ratio_rows(spark, pairs):
    df = spark.createDataFrame(
        [(Decimal(a) if a is not None else None, Decimal(q) if q is not None else None) for a, q in pairs],
        "a decimal(38,9), q decimal(38,9)",
    )
    return [r[0] for r in df.select(ratio("a", "q")).collect()]


def test_ratio_edges(spark):
    got = _ratio_rows(spark, [("130", "200"), ("200", "300"), ("0", "100"), ("50", "0"), (None, "1"), ("1", None),
                              ("-1", "3"), ("1", "-3"), ("2", "3"), ("1", "2000000000")])
    assert got == [Decimal("0.65"), Decimal("0.666666667"), Decimal("0"), None, None, None,
                   Decimal("-0.333333333"), Decimal("-0.333333333"), Decimal("0.666666667"), Decimal("1E-9")]


def test_ratio_rounds_half_away_from_zero(spark):
    # 1 / 2,000,000,000 = 0.0000000005 exactly: a tie at the ninth decimal.
    got = _ratio_rows(spark, [("1", "2000000000"), ("-1", "2000000000"), ("1", "2000000001")])
    assert got == [Decimal("0.000000001"), Decimal("-0.000000001"), Decimal("0")]


@settings(max_examples=25, deadline=None)
@given(
    st.decimals(min_value=-10**12, max_value=10**12, places=9, allow_nan=False, allow_infinity=False),
    st.decimals(min_value=-10**12, max_value=10**12, places=9, allow_nan=False, allow_infinity=False),
)
def test_ratio_matches_exact_arithmetic(spark, a, q):
    got = _ratio_rows(spark, [(str(a), str(q))])[0]
    if q == 0:
        assert got is None
        return
    from decimal import ROUND_HALF_UP, localcontext

    with localcontext() as ctx:
        ctx.prec = 80
        want = (a / q).quantize(Decimal("0.000000001"), rounding=ROUND_HALF_UP)
    assert got == want


def test_month_of(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.date(2026, 2, 28),), (None,)], "x date")
    assert [r[0] for r in df.select(month_of("x")).collect()] == [dt.date(2026, 2, 1), None]


def test_whitespace_set():
    assert set(WHITESPACE) == {" ", "\t", "\r", "\n", " "}


# Rules ------------------------------------------------------------------------------------------


def _apply(spark, schema, rows, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_gl_segment_trims_but_keeps_case(spark):
    got = _apply(spark, "g string", [(" CORE_A ",), ("core_a",), ("LANG_B",), ("PROF_A",), ("MISC",), (None,)],
                 R.gl_segment(F.col("g")))
    assert got == ["CORE_SEGMENT", "OTHER_SEGMENT", "LANGUAGE_SEGMENT", "PROFESSIONAL_SEGMENT", "OTHER_SEGMENT", "OTHER_SEGMENT"]


def test_geography_branches_and_fallbacks(spark):
    rows = [("A1", "ZZ"), ("A2", "XX"), ("A2", "BB"), ("A2", "FF"), ("A2", "A2"), ("A2", "HH"), ("A2", "QQ"),
            ("A2", None), ("a2", "XX"), (None, "XX"), ("A3", "A1")]
    reps = _apply(spark, "o string, b string", rows, R.rep_by_geography(F.col("o"), F.col("b")))
    regions = _apply(spark, "o string, b string", rows, R.sub_region_by_geography(F.col("o"), F.col("b")))
    assert reps == ["Rep — Country A1", "Rep — Cluster Central", "Rep — Cluster North", "Rep — Cluster Caribbean",
                    "Rep — Country A2", "Rep — Cluster Andean", "Unassigned", "Unassigned", "Unassigned",
                    "Unassigned", "Unassigned"]
    assert regions == ["Country A1", "Multi-Country LATAM", "Multi-Country LATAM", "Multi-Country LATAM",
                       "Country A2", "Multi-Country LATAM", "Country A2", "Country A2", None, None, None]


def test_channel_a_order_and_nulls(spark):
    rows = [
        ("BIG CONSUMER BOOKS", None, None),   # name test of the first branch wins over Retail
        ("X", "DISTRIBUTOR", "RET"),          # l1 distributor before l3 retail
        ("X", None, "UNI"),
        (None, None, None),                   # every test NULL: falls through
        ("ANDES DISTRIBUTION", None, None),
        ("CITY BOOKS", None, None),
        ("ECOMMERCE SHOP", None, None),       # private-individual name, still unclassified channel
    ]
    got = _apply(spark, "n string, l1 string, l3 string", rows, R.channel_a(F.col("n"), F.col("l1"), F.col("l3")))
    assert got == ["Direct", "Distributor", "Direct", "Unclassified", "Distributor", "Retail", "Unclassified"]


def test_name_collapse(spark):
    rows = [("CONSUMER X",), ("ECOMMERCE",), ("STORE CASH SALE 1",), ("BIG CONSUMER",), (None,)]
    got = _apply(spark, "n string", rows, R.name_collapse(F.col("n")))
    assert got == ["PRIVATE INDIVIDUAL", "PRIVATE INDIVIDUAL", "PRIVATE INDIVIDUAL", "BIG CONSUMER", None]


def test_tax_id_and_channel_b(spark):
    rows = [(" 11 ", "J1"), (" ", "J2"), ("", None), (None, None)]
    df = spark.createDataFrame(rows, "i string, c string")
    tax_id, kind = R.tax_id_resolve(F.col("i"), F.col("c"))
    assert [tuple(r) for r in df.select(tax_id, kind).collect()] == [
        (" 11 ", "individual"), ("J2", "company"), (None, "company"), (None, "company")]
    rows = [("DIST_001", "PC_DIRECT_1", "1"), ("B1", "PC_DIRECT_2", None), ("B1", "pc_direct_1", " 7 "),
            ("B1", None, None), (None, None, "")]
    got = _apply(spark, "k string, p string, i string", rows, R.channel_b(F.col("k"), F.col("p"), F.col("i")))
    assert got == ["Distributor", "Direct", "Direct", "Unclassified", "Unclassified"]


def test_owner_rules_compare_exactly(spark):
    rows = [("Rep — South B Junior",), ("Rep - South B",), ("Rep — North B ",), ("Rep — Key Accounts B",), (None,)]
    regions = _apply(spark, "o string", rows, R.sub_region_by_owner(F.col("o")))
    reps = _apply(spark, "o string", rows, R.rep_by_contract(F.col("o")))
    assert regions == ["Country B — South", "Country B — Unassigned", "Country B — Unassigned",
                       "Country B — Key Accounts", "Country B — Unassigned"]
    assert reps == ["Rep — South B Junior", "Rep - South B", "Rep — North B ", "Rep — Key Accounts B", "Unassigned"]


def test_intercompany_flags(spark):
    assert _apply(spark, "t string", [("INT",), ("int",), (None,)], R.intercompany_a(F.col("t"))) == [
        "Internal", "External", "External"]
    assert _apply(spark, "t string", [("INTERCOMPANY",), ("intercompany",), (None,)], R.intercompany_b(F.col("t"))) == [
        "Internal", "External", "External"]


def test_rules_follow_configuration(spark):
    custom = ErpBRules(default_country="Country Z", unassigned_rep="Open")
    assert _apply(spark, "c string", [(None,), ("",)], R.default_country(F.col("c"), custom)) == ["Country Z", ""]
    assert _apply(spark, "o string", [(None,)], R.rep_by_contract(F.col("o"), custom)) == ["Open"]
    rules = ErpARules(home_origin="H1", home_rep="Rep — Home", home_sub_region="Home")
    assert _apply(spark, "o string, b string", [("H1", "X")], R.rep_by_geography(F.col("o"), F.col("b"), rules)) == ["Rep — Home"]
