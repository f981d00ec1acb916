"""Laws the marts and checks must satisfy, and brute-force checks of queries without SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import d, inputs, table
from compare import rows_of_spark
from quotaline.config import Plan
from quotaline.operators.conform import ContractError
from quotaline.plans import allocation as A
from quotaline.plans import cascade, masters, quality
from quotaline.plans import marts as M
from quotaline.plans.quota import sales_quota
from quotaline.sources.schemas import INPUTS
from quotaline.sources.tables import Inputs, read_source
from quotaline.tasks import checks, models, steps

ZERO = Decimal(0)


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_mart_does_not_depend_on_partitioning_or_order(spark, odd):
    base = rows_of_spark(models.rep_performance(spark, odd))
    shuffled = {
        name: read_source(spark, name, odd).repartition(7).sortWithinPartitions(F.rand(3)) for name in INPUTS
    }
    i = Inputs(spark, odd, overrides=shuffled)
    master = masters.build_customer_master(i, Plan())
    cells = A.attributed_cells(i.stn_billings, master)
    again = rows_of_spark(M.rep_performance(A.measures_from_cells(cells, sales_quota(i.sales_quota_excel_loaded))))
    assert again == base


def test_mart_totals_equal_allocation_totals(spark, odd):
    alloc = models.rep_allocation(spark, odd)
    actual = alloc.where("record_source <> 'QUOTA'").agg(F.sum(F.coalesce("total_amount_reporting", F.lit(0)))).first()[0]
    quota = alloc.where("record_source = 'QUOTA'").agg(F.sum(F.coalesce("quota_amount_reporting", F.lit(0)))).first()[0]
    mart = models.rep_performance(spark, odd).agg(F.sum("actual_amount_reporting"), F.sum("quota_amount_reporting")).first()
    assert (mart[0], mart[1]) == (actual, quota)


def test_line_level_and_cell_paths_agree(spark, odd):
    alloc = models.rep_allocation(spark, odd)
    assert rows_of_spark(M.rep_performance(A.measures_from_allocation(alloc))) == rows_of_spark(
        models.rep_performance(spark, odd)
    )


def test_rollup_levels_have_equal_monthly_totals(spark, odd):
    totals = defaultdict(dict)
    for r in models.regional_rollup(spark, odd).groupBy("plan_month", "level").agg(
        F.sum("actual_amount_reporting").alias("a"), F.sum("quota_amount_reporting").alias("q")
    ).collect():
        totals[r.plan_month][r.level] = (r.a, r.q)
    assert totals
    for levels in totals.values():
        assert set(levels) == {"rep", "sub_region", "region"}
        assert len(set(levels.values())) == 1


def test_reconciliation_law(spark, odd):
    for r in checks.reconcile_actuals(spark, odd).collect():
        assert r.allocated_amount == r.billed_amount - r.dropped_amount + r.excess_amount


def test_audit_trace_sums_to_the_mart(spark, odd):
    trace = checks.audit_trace(spark, odd).groupBy("plan_month", "sub_region", "sales_rep").agg(
        F.sum(F.coalesce("amount", F.lit(0))).alias("a")
    )
    traced = {(r.plan_month, r.sub_region, r.sales_rep): r.a for r in trace.collect()}
    mart = models.rep_performance(spark, odd).collect()
    for r in mart:
        assert traced.get((r.plan_month, r.sub_region, r.sales_rep), ZERO) == r.actual_amount_reporting


def test_scope_exclusions_account_for_every_line(spark, odd):
    n = sum(r.n_lines for r in checks.scope_exclusions(spark, odd).collect())
    assert n == read_source(spark, "stn_billings", odd).count()


def test_approx_distinct_customers_within_five_percent(spark, odd):
    approx = {(r.plan_month, r.sales_rep): (r.approx_customers, r.n_lines) for r in
              models.approx_distinct_customers(spark, odd).collect()}
    alloc = models.rep_allocation(spark, odd).where("record_source <> 'QUOTA'")
    exact = alloc.groupBy(F.trunc("event_date", "month").alias("m"), "sales_rep").agg(
        F.count_distinct("bill_to_customer_number").alias("n"), F.count(F.lit(1)).alias("lines")
    )
    for r in exact.collect():
        est, lines = approx[(r.m, r.sales_rep)]
        assert lines == r.lines
        assert abs(est - r.n) <= 0.05 * r.n + 1e-9


def test_approx_quantiles_rank_bound(spark, odd):
    alloc = models.rep_allocation(spark, odd).where("record_source <> 'QUOTA' AND total_amount_reporting IS NOT NULL")
    groups = defaultdict(list)
    for r in alloc.select("sub_region", "total_amount_reporting").collect():
        groups[r.sub_region].append(r.total_amount_reporting)
    for r in models.approx_amount_quantiles(spark, odd).collect():
        values = sorted(groups[r.sub_region])
        n = len(values)
        assert r.n_lines == n
        for q, got in ((0.5, r.p50_amount_reporting), (0.9, r.p90_amount_reporting)):
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks, "the estimate must be an amount of the group"
            assert min(abs(i - q * n) for i in ranks) <= max(0.01 * n, 1)


def test_contract_owner_changes_brute_force(spark, odd):
    rows = read_source(spark, "erp_b_rep_contracts", odd).collect()
    by_customer = defaultdict(list)
    for r in rows:
        if r.report_date is not None:
            by_customer[r.customer_id_norm].append(r)
    want = Counter()
    for history in by_customer.values():
        history.sort(key=lambda r: (r.report_date, r.source_row_id))
        prev = None
        for i, r in enumerate(history):
            if i == 0 or r.account_owner != prev:
                want[(r.source_row_id, None if i == 0 else prev, i == 0)] += 1
            prev = r.account_owner
    got = Counter((r.source_row_id, r.previous_owner, r.is_first) for r in checks.contract_owner_changes(spark, odd).collect())
    assert got == want


def test_rep_cascade_tiers(spark):
    # Made-up customers, one for each tier of the cascade.
    i = inputs(spark, {
        "erp_a_customers": [
            dict(customer_id="1", customer_name="Plain"),
            dict(customer_id="2", customer_name="Town Books"),
            dict(customer_id="3", customer_name="Nobody"),
            dict(customer_id="3", customer_name="Nobody again"),
        ],
        "erp_a_invoices": [
            dict(origin_country="A2", customer_id=" 1 ", country_code="xx", transaction_date=d("2025-01-01")),
            dict(origin_country="A2", customer_id="2", country_code="QQ", transaction_date=d("2025-01-01")),
        ],
        "erp_b_customers": [
            dict(customer_id="B1", country="XX"),
            dict(customer_id="B2", country="Country B"),
            dict(customer_id="B3", country=" xx", individual_tax_id="1"),
            dict(customer_id="B4", individual_tax_id="1"),
        ],
        "erp_b_rep_contracts": [
            dict(customer_id_norm="B1", account_owner="Rep — South B", report_date=d("2026-01-05")),
            dict(customer_id_norm="B2", account_owner=None, report_date=d("2026-01-05")),
        ],
    })
    out = cascade.rep_cascade(i.erp_a_customers, i.erp_a_invoices, i.erp_b_customers, i.erp_b_rep_contracts)
    got = {(r.record_source, r.customer_id): (r.sales_rep, r.decided_by) for r in out.collect()}
    assert got == {
        ("ERP_A", "1"): ("Rep — Cluster Central", "geography"),
        ("ERP_A", "2"): ("Rep — Retail", "customer_type"),
        ("ERP_A", "3"): ("Unassigned", "default"),
        ("ERP_B", "B1"): ("Rep — South B", "direct"),
        ("ERP_B", "B2"): ("Unassigned", "default"),
        ("ERP_B", "B3"): ("Rep — Cluster Central", "geography"),
        ("ERP_B", "B4"): ("Rep — Direct Accounts", "customer_type"),
    }


def test_master_check_fails_on_a_broken_contract(spark, odd):
    master = models.customer_master(spark, odd)
    with pytest.raises(ContractError):
        quality.master_contract_check(master.drop("sub_region"))
    with pytest.raises(ContractError):
        quality.master_contract_check(master.withColumn("inclusion_date", F.col("inclusion_date").cast("string")))


def test_union_fails_when_a_master_lacks_a_column(spark, odd):
    a = models.customer_master_a(spark, odd)
    c = models.customer_master_c(spark, odd).drop("ship_to_location_country")
    with pytest.raises(ContractError):
        masters.customer_master(a, c)


def test_strict_read_fails_on_missing_or_mistyped_columns(spark, odd, scratch):
    lines = read_source(spark, "stn_billings", odd)
    lines.drop("business_unit").write.parquet(f"{scratch}/missing/stn_billings.parquet")
    lines.withColumn("amount_net_reporting", F.col("amount_net_reporting").cast("string")).write.parquet(
        f"{scratch}/mistyped/stn_billings.parquet"
    )
    with pytest.raises(ContractError):
        read_source(spark, "stn_billings", f"{scratch}/missing")
    with pytest.raises(ContractError):
        read_source(spark, "stn_billings", f"{scratch}/mistyped")


def test_quota_validate_fails_on_a_missing_column(spark, odd):
    from quotaline.plans.quota import validate_quota

    with pytest.raises(ValueError):
        validate_quota(read_source(spark, "sales_quota_excel_loaded", odd).drop("sub_region"))


def test_quota_validation_reasons(spark):
    # Made-up export rows, one per reason, plus a duplicated grain and a NULL amount.
    i = inputs(spark, {"sales_quota_excel_loaded": [
        dict(plan_month="2026-01-15", sales_rep="R", sub_region="S", quota_amount_reporting="1"),
        dict(plan_month="46023", sales_rep="R", sub_region="S", quota_amount_reporting="1"),
        dict(plan_month="2026-02-01", sales_rep="R", sub_region="S", quota_amount_reporting="1,5"),
        dict(plan_month="2026-02-01", sales_rep=" ", sub_region="S", quota_amount_reporting="1"),
        dict(plan_month="2026-03-01", sales_rep="R", sub_region="S", quota_amount_reporting="1"),
        dict(plan_month=" 2026-03-01", sales_rep="R", sub_region="S", quota_amount_reporting="2"),
        dict(plan_month="2026-04-01", sales_rep="R", sub_region="S", quota_amount_reporting=None),
        dict(plan_month="2026-04-01", sales_rep="R", sub_region="S ", quota_amount_reporting="3"),
    ]})
    from quotaline.plans.quota import validate_quota

    got = [r.reject_reason for r in validate_quota(i.sales_quota_excel_loaded).orderBy("plan_month", "quota_amount_reporting").collect()]
    assert sorted(got, key=str) == sorted(
        ["bad_month", "bad_month", "bad_amount", "blank_key", "duplicate_grain", "duplicate_grain", None, None], key=str
    )


def test_cycle_bounds_are_inclusive(spark, odd):
    lines = steps.cycle_scope(spark, odd)
    dates = [r.transaction_date for r in lines.select("transaction_date").distinct().collect()]
    assert min(dates) >= dt.date(2026, 1, 1) and max(dates) <= dt.date(2026, 12, 31)


@pytest.mark.parametrize("count_matches", [False, True])
@pytest.mark.parametrize("share", [None, 0.001, 0.2])
def test_salted_attribution_equals_the_plain_join(spark, odd, share, count_matches):
    i = Inputs(spark, odd)
    master = masters.build_customer_master(i, Plan())
    lines = i.stn_billings.select("billing_line_id", "record_source", "bill_to_customer_number", "amount_net_reporting")
    plain = rows_of_spark(A.attribute(lines, master).select(*sorted(A.attribute(lines, master).columns)))
    salted = A.attribute_lines(lines, master, hot_share=share, lines_per_bucket=5, count_matches=count_matches)
    assert rows_of_spark(salted.select(*sorted(salted.columns))) == plain


def test_busy_customer_with_several_master_rows_is_spread_by_its_joined_rows(spark):
    # Made-up lines: one customer with most lines and eight master rows, one without a master row, one without a number.
    keys = ["busy"] * 100 + ["unknown"] * 20 + [None] * 5
    lines = table(spark, "stn_billings", [dict(record_source="ERP_A", bill_to_customer_number=k) for k in keys])
    master = spark.createDataFrame(
        [("ERP_A", k, f"rep {i}", "S") for i in range(8) for k in ("busy", None)],
        "record_source string, bill_to_customer_number string, sales_rep string, sub_region string",
    )
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = A.attribute_lines(lines, master, lines_per_bucket=100, count_matches=True)
        parts = joined.groupBy("bill_to_customer_number", F.spark_partition_id().alias("part")).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    found = {k: [r["count"] for r in parts if r.bill_to_customer_number == k] for k in ("busy", "unknown", None)}
    assert {k: sum(v) for k, v in found.items()} == {"busy": 800, "unknown": 20, None: 5}
    assert len(found["busy"]) > 1


def test_attainment_trend_pairs_only_the_previous_calendar_month(spark):
    # Made-up mart rows: a gap in February, a NULL rep as its own group, a zero quota.
    perf = spark.createDataFrame(
        [
            (d("2026-01-01"), "S", "R", Decimal("10"), Decimal("20"), Decimal("0.5")),
            (d("2026-03-01"), "S", "R", Decimal("30"), Decimal("20"), Decimal("1.5")),
            (d("2026-04-01"), "S", "R", Decimal("5"), Decimal("0"), None),
            (d("2026-02-01"), "S", None, Decimal("7"), Decimal("7"), Decimal("1")),
            (d("2026-03-01"), "S", None, Decimal("14"), Decimal("7"), Decimal("2")),
        ],
        "plan_month date, sub_region string, sales_rep string, actual_amount_reporting decimal(38,9), "
        "quota_amount_reporting decimal(38,9), attainment_pct decimal(38,9)",
    )
    got = {(r.plan_month.isoformat(), r.sales_rep): (r.actual_change, r.attainment_change)
           for r in M.attainment_trend(perf).collect()}
    assert got == {
        ("2026-01-01", "R"): (None, None),
        ("2026-03-01", "R"): (None, None),
        ("2026-04-01", "R"): (Decimal("-25"), None),
        ("2026-02-01", None): (None, None),
        ("2026-03-01", None): (Decimal("7"), Decimal("1")),
    }


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_territory_change_impact_is_the_mart_under_each_log(spark, data_dir, sample):
    from quotaline.plans import refresh, territory

    root = f"{data_dir}/{sample}"
    log = read_source(spark, "erp_b_rep_contracts", root)
    log = territory.contracts_as_of(log, Plan().scope.cycle.end)  # contracts dated ahead are no loads
    previous, latest = territory.latest_load_dates(log)
    assert previous < latest <= Plan().scope.cycle.end
    assert previous is not None and previous < latest

    def per_rep(contracts):
        perf = refresh.performance(Inputs(spark, root, {"erp_b_rep_contracts": contracts}), Plan())
        sums = defaultdict(lambda: ZERO)
        for r in perf.collect():
            sums[(r.sub_region, r.sales_rep)] += r.actual_amount_reporting
        return sums

    before = per_rep(territory.contracts_as_of(log, previous))
    after = per_rep(log)
    got = {(r.sub_region, r.sales_rep): r for r in models.territory_change_impact(spark, root).collect()}
    for key in set(got) | set(before) | set(after):
        row = got.get(key)
        b, a = (row.actual_amount_before, row.actual_amount_after) if row else (ZERO, ZERO)
        assert (b, a) == (before[key], after[key]), key
        if row:
            assert row.actual_change == a - b


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_customer_rep_moves_is_the_difference_of_two_masters(spark, data_dir, sample):
    from quotaline.plans import territory

    root = f"{data_dir}/{sample}"
    i = Inputs(spark, root)
    log = i.erp_b_rep_contracts
    log = territory.contracts_as_of(log, Plan().scope.cycle.end)  # contracts dated ahead are no loads
    previous, latest = territory.latest_load_dates(log)
    assert previous < latest <= Plan().scope.cycle.end

    def reps(contracts):
        b = masters.customer_master_b(
            i.erp_b_invoices, i.erp_b_customers, contracts, i.erp_b_profit_centers, Plan().erp_b
        )
        return {r.bill_to_customer_number: (r.sales_rep, r.sub_region) for r in b.collect()}

    before, after = reps(territory.contracts_as_of(log, previous)), reps(log)
    assert set(before) == set(after)
    from quotaline.operators.scope import billed_scope

    lines, amounts = Counter(), defaultdict(lambda: ZERO)
    for r in billed_scope(i.stn_billings, Plan().scope).where(F.col("record_source") == "ERP_B").collect():
        if r.bill_to_customer_number is not None:
            lines[r.bill_to_customer_number] += 1
            amounts[r.bill_to_customer_number] += r.amount_net_reporting or ZERO
    got = {r.bill_to_customer_number: r for r in models.customer_rep_moves(spark, root).collect()}
    assert set(got) == {k for k in before if before[k] != after[k]}
    for k, r in got.items():
        assert (r.rep_before, r.sub_region_before, r.rep_after, r.sub_region_after) == (*before[k], *after[k])
        assert (r.n_lines, r.billed_amount) == (lines[k], amounts[k])
