"""Publishing, refresh, restatement and the two streaming jobs."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import d, table
from compare import rows_of_spark
from quotaline.config import Plan
from quotaline.plans import masters, refresh
from quotaline.plans.quota import sales_quota
from quotaline.sources import publish as P
from quotaline.sources.schemas import INPUTS
from quotaline.sources.tables import Inputs, read_source
from quotaline.streaming import billings, contracts
from quotaline.tasks import jobs, models


@pytest.fixture(scope="module")
def sample(data_dir):
    return f"{data_dir}/sf0.001"


def test_publish_makes_only_committed_versions_visible(spark, scratch):
    base = f"{scratch}/layers"
    first = spark.createDataFrame([(1,)], "x int")
    second = spark.createDataFrame([(2,), (3,)], "x int")
    P.publish(first, base, "t")
    P.publish(second, base, "t")
    # An attempt whose data landed but whose commit record never did stays invisible.
    second.write.parquet(f"{base}/t/data/v=999999999999999-crashed/attempt=x")
    assert sorted(r.x for r in P.read_published(spark, base, "t").collect()) == [2, 3]
    assert P.versions(spark, base, "t").count() == 2


def test_a_missing_version_is_told_without_a_job(spark, scratch):
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "missing version")
    try:
        assert P.published_or_none(spark, f"{scratch}/layers", "t") is None
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert P.versions(spark, f"{scratch}/layers", "t").isEmpty()
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(group)


def test_layer_publish_equals_the_mart_and_replaces_old_content(spark, sample):
    mart = rows_of_spark(models.rep_performance(spark, sample))
    assert rows_of_spark(jobs.layer_publish(spark, sample)) == mart
    again = jobs.layer_publish(spark, sample)
    assert rows_of_spark(again) == mart
    assert again.count() == sum(mart.values())


def test_full_refresh_resumes_after_a_stop_without_duplicates(spark, sample, scratch):
    base = f"{scratch}/refresh"
    run_id = f"run={uuid.uuid4().hex[:8]}"
    i = Inputs(spark, sample)
    with pytest.raises(refresh.RefreshStopped):
        refresh.full_refresh(spark, i, base, Plan(), run_id, stop_after="customer_master")
    assert P.versions(spark, base, "rep_performance").isEmpty()
    resumed = rows_of_spark(refresh.full_refresh(spark, i, base, Plan(), run_id))
    clean = rows_of_spark(refresh.full_refresh(spark, i, f"{scratch}/clean", Plan(), "run=clean"))
    assert resumed == clean
    for layer in refresh.LAYERS:
        attempts = os.listdir(f"{base}/{layer}/data/{run_id}")
        assert len(attempts) == 1, layer
    rejected = P.read_published(spark, base, "quota_quarantine", run_id)
    assert rejected.where("reject_reason IS NULL").count() == 0


def test_full_refresh_reads_only_accepted_quota(spark, sample, scratch):
    i = Inputs(spark, sample)
    out = refresh.full_refresh(spark, i, f"{scratch}/r", Plan(), "run=a")
    from quotaline.plans.quota import accepted_quota, validate_quota

    accepted = accepted_quota(validate_quota(i.sales_quota_excel_loaded))
    want = refresh.performance(i, Plan(), quota=sales_quota(accepted))
    assert rows_of_spark(out) == rows_of_spark(want)


def test_contract_load_is_exactly_once(spark, scratch):
    # Made-up weekly contract deltas; the second delta repeats content under a new row id.
    rows = [
        dict(source_row_id=1, customer_id_norm="B1", account_owner="Rep — South B", report_date=d("2026-01-05")),
        dict(source_row_id=2, customer_id_norm=" B2", account_owner=None, account_group="", report_date=None),
        dict(source_row_id=3, customer_id_norm="B1", account_owner="Rep — South B", report_date=d("2026-01-05")),
        dict(source_row_id=4, customer_id_norm=None, account_owner="Rep - North B", report_date=d("2027-02-01")),
    ]
    landing, history, ckpt = f"{scratch}/landing", f"{scratch}/history", f"{scratch}/ckpt"
    table(spark, "erp_b_rep_contracts", rows[:2]).write.parquet(f"{landing}/week-01")
    contracts.load_contracts(spark, landing, history, ckpt)
    assert contracts.read_history(spark, history).count() == 2
    table(spark, "erp_b_rep_contracts", rows[2:]).write.parquet(f"{landing}/week-02")
    contracts.load_contracts(spark, landing, history, ckpt)
    contracts.load_contracts(spark, landing, history, ckpt)
    got = sorted(tuple(r) for r in contracts.read_history(spark, history).collect())
    want = sorted(tuple(r) for r in table(spark, "erp_b_rep_contracts", rows).collect())
    assert got == want


@pytest.mark.parametrize("newest_first", [False, True])
def test_billing_stream_equals_the_batch_mart(spark, sample, scratch, newest_first):
    i = Inputs(spark, sample)
    master = P.publish(masters.build_customer_master(i, Plan()), scratch, "master")
    quota = P.publish(sales_quota(i.sales_quota_excel_loaded), scratch, "quota")
    lines = i.stn_billings.withColumn("_q", F.coalesce(F.quarter("transaction_date") + F.year("transaction_date") * 4, F.lit(0)))
    quarters = sorted((r._q for r in lines.select("_q").distinct().collect()), reverse=newest_first)
    landing = f"{scratch}/landing"

    def land(numbers):
        for n in numbers:
            lines.where(F.col("_q") == quarters[n]).drop("_q").write.parquet(f"{landing}/batch-{n:03d}")

    def run(checkpoint):
        return rows_of_spark(billings.run_billing_stream(
            spark, landing, master, quota, f"{scratch}/live", f"{scratch}/{checkpoint}", max_files_per_trigger=3
        ))

    want = rows_of_spark(models.rep_performance(spark, sample))
    half = len(quarters) // 2
    land(range(half))
    assert run("first") != want
    land(range(half, len(quarters)))
    # A new checkpoint over the same published folder counts the files of both halves, once each.
    assert run("second") == want
    # The first stream goes on where it was, and a restart with no new files changes nothing.
    assert run("first") == want
    assert run("first") == want


def test_a_stream_batch_does_not_move_the_master(spark, scratch, monkeypatch):
    master = spark.createDataFrame(
        [("ERP_A", "1", "Rep 1", "North"), ("ERP_A", "1", "Rep 2", "North"), ("ERP_B", "1", "Rep 3", "South"), ("ERP_B", None, "Rep 4", "South")],
        "record_source string, bill_to_customer_number string, sales_rep string, sub_region string",
    )
    line = dict(business_unit=Plan().scope.segment, transaction_date=d("2026-03-05"), amount_net_reporting=5)
    for i, (source, number) in enumerate([("ERP_A", "1"), ("ERP_B", "1"), ("ERP_B", None), ("ERP_A", "1")]):
        rows = [dict(line, record_source=source, bill_to_customer_number=number)]
        table(spark, "stn_billings", rows).coalesce(1).write.parquet(f"{scratch}/landing/day-{i}")
    joins, attributed = [], billings.batch_actuals
    persisted = len(spark.sparkContext._jsc.getPersistentRDDs())

    def watched(*args):
        found = attributed(*args)
        joins.append(found._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0])
        return found

    monkeypatch.setattr(billings, "batch_actuals", watched)
    quota = sales_quota(table(spark, "sales_quota_excel_loaded", []))
    mart = billings.run_billing_stream(spark, f"{scratch}/landing", master, quota, f"{scratch}/live", f"{scratch}/ckpt", max_files_per_trigger=1)
    assert {(r.sales_rep, int(r.actual_amount_reporting)) for r in mart.collect()} == {("Rep 1", 10), ("Rep 2", 10), ("Rep 3", 5), (None, 5)}
    assert len(joins) == 4
    assert all("SortMergeJoin" in plan and "Broadcast" not in plan for plan in joins)
    # Once the first batch has persisted the master, only the lines' sums are shuffled: to be summed, for the join and per rep.
    assert [plan.count("Exchange hashpartitioning") for plan in joins[1:]] == [3, 3, 3]
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == persisted


def test_full_refresh_does_not_resume_over_changed_inputs(spark, sample, scratch):
    root = f"{scratch}/raw"
    for name in INPUTS:
        read_source(spark, name, sample).write.parquet(f"{root}/{name}.parquet")
    with pytest.raises(refresh.RefreshStopped):
        refresh.full_refresh(spark, Inputs(spark, root), f"{scratch}/r", Plan(), "run=a", stop_after="sales_quota_loaded")
    read_source(spark, "stn_billings", sample).limit(5).write.mode("append").parquet(f"{root}/stn_billings.parquet")
    with pytest.raises(refresh.InputsChanged):
        refresh.full_refresh(spark, Inputs(spark, root), f"{scratch}/r", Plan(), "run=a")


def test_restate_only_touches_chosen_months(spark, sample, scratch):
    i = Inputs(spark, sample)
    table_name = f"mart_{uuid.uuid4().hex[:8]}"
    refresh.create_mart_table(spark, table_name, f"{scratch}/{table_name}", refresh.performance(i, Plan()))
    before = {tuple(r) for r in spark.table(table_name).select(*[c for c in refresh.PERFORMANCE.fieldNames()]).collect()}
    quota = read_source(spark, "sales_quota_excel_loaded", sample).withColumn(
        "quota_amount_reporting", F.lit("1000")
    )
    lines = read_source(spark, "stn_billings", sample).where(
        ~F.coalesce(F.month("transaction_date") == 12, F.lit(False))
    )
    changed = Inputs(spark, sample, overrides={"sales_quota_excel_loaded": quota, "stn_billings": lines})
    chosen = [dt.date(2026, 3, 1), dt.date(2026, 12, 1), dt.date(2025, 6, 1)]
    # December loses every line but keeps quota; make it lose the quota too.
    changed.overrides["sales_quota_excel_loaded"] = quota.where(~F.col("plan_month").startswith("2026-12"))
    out = refresh.restate_periods(spark, changed, table_name, chosen)
    after = {tuple(r) for r in out.collect()}
    fresh = {tuple(r) for r in refresh.performance(changed, Plan()).collect()}
    in_chosen = lambda rows: {r for r in rows if r[0] in chosen}
    assert in_chosen(after) == in_chosen(fresh)
    assert not [r for r in after if r[0] == dt.date(2026, 12, 1)]
    assert {r for r in after if r[0] not in chosen} == {r for r in before if r[0] not in chosen}
    march = [r for r in after if r[0] == dt.date(2026, 3, 1) and r[4] != 0]
    assert march and all(r[4] % Decimal(1000) == 0 for r in march)


def test_full_refresh_stops_when_files_land_meanwhile(spark, sample, scratch, monkeypatch):
    root, build = f"{scratch}/raw", refresh.masters.customer_master
    for name in INPUTS:
        read_source(spark, name, sample).write.parquet(f"{root}/{name}.parquet")

    def late(*layers):
        read_source(spark, "stn_billings", sample).limit(5).write.mode("append").parquet(f"{root}/stn_billings.parquet")
        return build(*layers)

    monkeypatch.setattr(refresh.masters, "customer_master", late)
    with pytest.raises(refresh.InputsChanged):
        refresh.full_refresh(spark, Inputs(spark, root), f"{scratch}/r", Plan(), "run=a")
    assert P.published_or_none(spark, f"{scratch}/r", refresh.PERFORMANCE_MART) is None
