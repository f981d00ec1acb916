"""Credits and sales matched one after another, and running totals that cut through large keys."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from builders import money, table
from quotaline.operators.running import in_blocks, with_earlier
from quotaline.plans.settlement import credit_settlements


@pytest.fixture(autouse=True)
def several_blocks(spark):
    """Small blocks stay apart, so that customers are cut as in large tables."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def settled_in_turn(rows):
    """The rule as written: each credit takes from the oldest open sales dated on or before it."""
    lines = {r["billing_line_id"]: r for r in rows if r["amount_net_reporting"]}
    customers, out = defaultdict(list), set()
    for i, r in lines.items():
        who = (r["record_source"], r["bill_to_customer_number"], r["transaction_date"])
        if None in who:
            if r["amount_net_reporting"] < 0:
                out.add((i, None, -r["amount_net_reporting"]))
        else:
            customers[who[:2]].append((r["transaction_date"], i, r["amount_net_reporting"]))
    for events in customers.values():
        sales = [[day, i, amount] for day, i, amount in sorted(events) if amount > 0]
        for day, i, amount in sorted(events):
            need = -amount
            for sale in sales if need > 0 else ():
                taken = min(need, sale[2]) if sale[0] <= day else 0
                if taken > 0:
                    out.add((i, sale[1], taken))
                    sale[2] -= taken
                    need -= taken
            if need > 0:
                out.add((i, None, need))
    return out


def test_settlement_equals_taking_credits_in_turn(spark):
    draws = random.Random(7)
    rows = []
    for i in range(600):
        amount = draws.choice([None, 0, 1, 1]) and draws.choice([5, 7.5, 20, 0.000000001, 31]) * draws.choice([1, 1, 1, -1, -2])
        rows.append({
            "billing_line_id": draws.randrange(10_000), "record_source": draws.choice(["A", "A", "A", "B", None]),
            "bill_to_customer_number": draws.choice(["1", "1", "1", "1", " 1", "2", "3", None]),
            "transaction_date": draws.choice([None] + [dt.date(2026, 1, 1) + dt.timedelta(draws.randrange(40))] * 9),
            "amount_net_reporting": None if amount is None else money(amount),
        })
    rows = list({r["billing_line_id"]: r for r in rows}.values())
    got = credit_settlements(table(spark, "stn_billings", [*rows, *rows[:50]]).repartition(4)).collect()
    want = settled_in_turn(rows)
    assert len(got) == len(want) > 100
    assert {tuple(r) for r in got} == {(a, b, Decimal(c)) for a, b, c in want}


def test_lines_are_read_once_and_credits_without_a_customer_take_nothing(spark, scratch):
    # Made-up lines: a customer whose source and number are empty texts, and credits without source, customer or date.
    day = dt.date(2026, 1, 5)
    places = [("", "", day), ("", None, day), (None, "", day), ("", "", None), ("", "", day)]
    lines = [
        {"billing_line_id": i, "record_source": a, "bill_to_customer_number": b, "transaction_date": c, "amount_net_reporting": 10 if i == 1 else -3}
        for i, (a, b, c) in enumerate(places, 1)
    ]
    table(spark, "stn_billings", lines).write.parquet(f"{scratch}/lines")
    got = credit_settlements(spark.read.parquet(f"{scratch}/lines"))
    assert {tuple(r) for r in got.collect()} == {(2, None, 3), (3, None, 3), (4, None, 3), (5, 1, 3)}
    assert not [f for f in got.inputFiles() if f"{scratch}/lines" in f]


def test_earlier_rows_across_blocks(spark):
    draws = random.Random(1)
    rows = [("hot" if i % 10 else f"k{i}", i, draws.randint(-5, 5), draws.choice([None, i])) for i in range(500)]
    df = spark.createDataFrame(rows, "key string, i int, n long, mark int").repartition(3)
    blocks = in_blocks(df, ["key"], ["i"])
    assert blocks.where("key = 'hot'").select("_block").distinct().count() > 1
    found = with_earlier(blocks, ["key"], ["i"], {"total": "n"}, {"low": "n"}, {"last": "mark"})
    for r in found.collect():
        before = [x for x in rows if x[0] == r.key and x[1] < r.i]
        marks = [x[3] for x in before if x[3] is not None]
        assert (r.total, r.low, r["last"]) == (sum(x[2] for x in before), min((x[2] for x in before), default=None), marks[-1] if marks else None)
