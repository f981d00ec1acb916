"""The lag per key and month against a plain per-key walk, with one key holding most rows."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotaline.operators.ordered import with_previous
from quotaline.plans import quality


def _history(seed: int):
    # Made-up contract log: one customer holds most rows, plus a NULL customer,
    # NULL owners, repeated dates and repeated owners.
    rng = random.Random(seed)
    owners = ["Rep 1", "Rep 1 ", "Rep-2", None]
    rows, row_id = [], 0
    for customer, n in (("HOT", 400), ("C1", 7), ("C2", 1), (None, 12), ("C3", 30)):
        for _ in range(n):
            row_id += 1
            day = dt.date(2025, 1, 1) + dt.timedelta(days=7 * rng.randrange(20))
            rows.append((row_id, customer, rng.choice(owners), day))
    return rows


def _walk(rows):
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[1]].append(r)
    want = Counter()
    for history in by_key.values():
        history.sort(key=lambda r: (r[3], r[0]))
        prev = None
        for i, r in enumerate(history):
            if i == 0 or r[2] != prev:
                want[(r[0], None if i == 0 else prev, i == 0)] += 1
            prev = r[2]
    return want


@pytest.mark.parametrize("partitions", [1, 3, 16, 600])
def test_owner_changes_match_a_walk(spark, partitions):
    rows = _history(partitions)
    contracts = spark.createDataFrame(
        rows, "source_row_id long, customer_id_norm string, account_owner string, report_date date"
    ).repartition(partitions)
    got = Counter(
        (r.source_row_id, r.previous_owner, r.is_first)
        for r in quality.contract_owner_changes(contracts).collect()
    )
    assert got == _walk(rows)


def test_every_row_gets_its_predecessor(spark):
    rows = _history(7)
    df = spark.createDataFrame(rows, "id long, k string, v string, d date")
    out = {r.id: (r.previous, r.is_first) for r in with_previous(df, "k", ["d", "id"], "v").collect()}
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[1]].append(r)
    for history in by_key.values():
        history.sort(key=lambda r: (r[3], r[0]))
        for i, r in enumerate(history):
            assert out[r[0]] == (history[i - 1][2] if i else None, i == 0)
    assert len(out) == len(rows)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_large_hot_key_equals_a_plain_lag(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        ids = spark.range(200_000)
        day = F.expr("date_add(date'2023-01-02', cast(pmod(xxhash64(id), 1400) as int))")
        owner = F.concat(F.lit("Rep "), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4)))
        key = F.when(F.col("id") % 3 > 0, "HOT").otherwise(F.concat(F.lit("C"), F.col("id") % 5000))
        df = ids.select("id", key.alias("k"), owner.alias("v"), day.alias("d"), F.lit("x").alias("extra"))
        plain = Window.partitionBy("k").orderBy("d", "id")
        want = df.select("*", F.lag("v").over(plain).alias("previous"), (F.row_number().over(plain) == 1).alias("is_first"))
        got = with_previous(df, "k", ["d", "id"], "v")
        assert got.exceptAll(want).count() == 0 and got.count() == 200_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_hot_key_is_split_over_partitions(spark):
    rows = _history(3)
    df = spark.createDataFrame(rows, "id long, k string, v string, d date")
    plan = with_previous(df, "k", ["d", "id"], "v")._jdf.queryExecution().executedPlan().toString()
    # The rows themselves are windowed per key and month; only one row per month is windowed per key.
    assert "hashpartitioning(k" in plan and "_month" in plan
    assert plan.count("lag(v") == len(re.findall(r"lag\(v[^)]*\) windowspecdefinition\(k#\d+, _month", plan)) > 0


_row = st.tuples(
    st.sampled_from(["A", "B", "A ", None]),
    st.integers(min_value=0, max_value=6),
    st.sampled_from(["x", "y", None]),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(_row, max_size=40), st.integers(min_value=1, max_value=9))
def test_with_previous_matches_a_walk_on_any_log(spark, rows, partitions):
    log = [(i, k, v, dt.date(2025, 1, 1) + dt.timedelta(days=day)) for i, (k, day, v) in enumerate(rows)]
    df = spark.createDataFrame(log, "id long, k string, v string, d date")
    got = {r.id: (r.previous, r.is_first) for r in with_previous(df, "k", ["d", "id"], "v").collect()}
    by_key = defaultdict(list)
    for r in log:
        by_key[r[1]].append(r)
    want = {}
    for history in by_key.values():
        history.sort(key=lambda r: (r[3], r[0]))
        for i, r in enumerate(history):
            want[r[0]] = (history[i - 1][2] if i else None, i == 0)
    assert got == want
