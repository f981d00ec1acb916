"""Backfills, bridges, targets, summaries and alerts on small made-up tables and on the smallest sample."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from builders import d, money, table
from compare import rows_of_spark
from quotaline.config import DEFAULT_PLAN
from quotaline.plans import allocation, backfill, bridge, masters, summaries, targets
from quotaline.sources.schemas import BILLING_CHANGES
from quotaline.sources.tables import Inputs, read_changes
from quotaline.streaming.alerts import run_ownership_alerts

CENT = Decimal("0.01")


def test_backfill_in_portions_and_again(spark, data_dir):
    root = f"{data_dir}/odd"
    lines, log = Inputs(spark, root).stn_billings, read_changes(spark, root)
    once = backfill.apply_changes(lines, log)
    middle = log.selectExpr("percentile_approx(change_id, 0.5) m").first().m
    parts = backfill.apply_changes(backfill.apply_changes(lines, log.where(f"change_id <= {middle}")), log.where(f"change_id > {middle}"))
    want = rows_of_spark(once)
    assert rows_of_spark(parts) == want == rows_of_spark(backfill.apply_changes(once, log))


def test_an_empty_log_changes_no_month(spark, data_dir):
    assert backfill.restatement_scope(Inputs(spark, f"{data_dir}/sf0.001"), spark.createDataFrame([], BILLING_CHANGES)).count() == 0


def test_bridge_effects_by_hand(spark):
    cell = "month date, sub_region string, sales_rep string, product_key string, amount decimal(38,9), quantity decimal(38,9)"
    rows = [
        ("2026-01-01", None, "r", "p", 100, 10), ("2026-02-01", None, "r", "p", 240, 20),
        ("2026-01-01", None, "r", None, 300, 10), ("2026-02-01", None, "r", None, 155, 5),
        ("2026-01-01", None, "r", "gone", 7, 1), ("2026-02-01", None, "r", "new", 11, 1), ("2026-02-01", None, "r", "back", -4, -1),
        ("2026-11-01", "s", "r", "p", -1, 3), ("2026-12-01", "s", "r", "p", 5, 2),
    ]
    cells = spark.createDataFrame([(d(m), s, r, p, money(a), money(q)) for m, s, r, p, a, q in rows], cell)
    got = {(r.plan_month.month, r.sub_region): tuple(r)[3:] for r in bridge.actuals_bridge(cells).collect()}
    # Comparable products went from 400 for 20 to 395 for 25: 500 at the old mix, 200 + 150 at their own quantities.
    assert got.pop((2, None)) == tuple(map(money, (407, 402, 100, -150, 45, 0)))
    assert got.pop((3, None)) == tuple(map(money, (402, 0, 0, 0, 0, -402)))
    third = Decimal("-0.666666667")
    assert got == {(11, "s"): tuple(map(money, (0, -1, 0, 0, 0, -1))), (12, "s"): (*map(money, (-1, 5)), third + 1, money(0), 5 - third, money(0))}


def test_targets_share_out_every_cent(spark):
    draws = random.Random(4)
    quota = [(dt.date(2026, m, 1), s, r, money(draws.choice([100, 0.015, 7.77, 1e6, 0]))) for m in (1, 2) for s, r in (("x", "r"), (None, None), ("y", "none"))]
    performance = spark.createDataFrame(quota, "plan_month date, sub_region string, sales_rep string, quota_amount_reporting decimal(38,9)")
    owned = [("ERP_A", str(i), *draws.choice([("x", "r"), (None, None)])) for i in range(40)]
    master = spark.createDataFrame([*owned, owned[0]], "record_source string, bill_to_customer_number string, sub_region string, sales_rep string")
    sold = {str(i): money(draws.choice([1, 1, 2.5, 333.333333333])) for i in range(36)}
    billed = spark.createDataFrame([("ERP_A", i, a) for i, a in sold.items()], "record_source string, bill_to_customer_number string, billed_last_year decimal(38,9)")
    want = set()
    for month, sub_region, rep, amount in quota:
        cents = int((amount / CENT).quantize(Decimal(1), ROUND_HALF_UP))
        mine = [i for _, i, s, r in owned if (s, r) == (sub_region, rep) and i in sold]
        share = {i: Fraction(cents) * Fraction(sold[i]) / Fraction(sum(sold[j] for j in mine)) for i in mine}
        left = cents - sum(int(x) for x in share.values())
        first = sorted(mine, key=lambda i: (int(share[i]) - share[i], i))[:left]
        if amount > 0:
            want |= {(month, sub_region, rep, "ERP_A", i, sold[i], money((int(share[i]) + (i in first)) * CENT)) for i in mine}
            want |= set() if mine else {(month, sub_region, rep, None, None, None, money(cents * CENT))}
    got = [tuple(r) for r in targets.customer_targets(performance, master, billed).collect()]
    assert len(got) == len(want) and set(got) == want


def test_merged_summaries_stay_within_their_error(spark, data_dir):
    i = Inputs(spark, f"{data_dir}/sf0.01")
    actuals = allocation.actual_rows(i.stn_billings, masters.build_customer_master(i, DEFAULT_PLAN), DEFAULT_PLAN.scope)
    found = summaries.period_summaries(summaries.monthly_summaries(actuals)).collect()
    exact = defaultdict(list)
    for r in actuals.select("event_date", "sales_rep", "bill_to_customer_number", "total_amount_reporting").collect():
        for period in (("cycle", d("2026-01-01")), ("quarter", dt.date(2026, (r.event_date.month - 1) // 3 * 3 + 1, 1))):
            exact[*period, r.sales_rep].append((r.bill_to_customer_number, r.total_amount_reporting))
    assert {tuple(r)[:3] for r in found} == set(exact)
    for r in found:
        rows = exact[tuple(r)[:3]]
        customers, amounts = {c for c, _ in rows} - {None}, [float(a) for _, a in rows if a is not None]
        assert r.n_lines == len(rows) and abs(r.approx_customers - len(customers)) <= max(0.05 * len(customers), 0.5)
        assert max(sum(a < r.median_amount for a in amounts), sum(a > r.median_amount for a in amounts)) <= 0.51 * len(amounts)


def test_alerts_come_once_however_loads_arrive(spark, scratch):
    draws = random.Random(2)
    rows = [
        {"customer_id_norm": draws.choice(["a", "b", "c", None]), "account_owner": draws.choice(["X", "Y", None]),
         "report_date": draws.choice([None] + [d("2026-01-05") + dt.timedelta(7 * w) for w in range(12)])}
        for _ in range(90)
    ]
    loads = defaultdict(dict)
    for r in rows:  # the last row of a customer in a load counts
        if r["report_date"]:
            loads[r["customer_id_norm"]][r["report_date"]] = r["account_owner"]
    want = set()
    for customer, owners in loads.items():
        held = None
        for day, owner in sorted(owners.items()):
            if held and owner != held[0]:
                want.add((customer, day, held[0], owner, held[1]))
            if not held or owner != held[0]:
                held = owner, day
    log = table(spark, "erp_b_rep_contracts", rows).coalesce(1)
    run = lambda: run_ownership_alerts(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint", max_files_per_trigger=1).collect()
    parts = ["source_row_id <= 50", "source_row_id > 50 and source_row_id % 2 = 0", "source_row_id > 40"]  # one load is split, some rows come twice
    for i, part in enumerate(parts):
        log.where(part).write.parquet(f"{scratch}/landing/{i}")
        if i != 1:
            got = run()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert {tuple(r) for r in run()} == want
