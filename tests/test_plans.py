"""The physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

from quotaline.tasks import checks, models


def plan_text(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_performance_plan_stays_in_the_jvm_and_pushes_filters(spark, data_dir):
    text = plan_text(models.rep_performance(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in text
    assert "WindowGroupLimit" in text
    assert "EqualTo(business_unit,CORE_SEGMENT)" in text
    assert "GreaterThanOrEqual(transaction_date,2026-01-01)" in text


def test_billing_lines_are_aggregated_before_the_attribution_join(spark, data_dir):
    text = plan_text(models.rep_performance(spark, f"{data_dir}/sf0.001"))
    scan = text.index("stn_billings")
    partial = text.rfind("partial_sum", 0, scan)
    assert partial != -1, "a partial aggregate must sit above the billing scan"


def test_allocation_reads_only_needed_billing_columns(spark, data_dir):
    text = plan_text(checks.scope_exclusions(spark, f"{data_dir}/sf0.001"))
    start = text.index("ReadSchema: struct<", text.index("stn_billings"))
    schema = text[start : text.index(">", start)]
    assert "product_title" not in schema and "invoice_number" not in schema


def test_stream_batches_are_aggregated_before_the_attribution_join(spark, data_dir):
    from quotaline.config import Plan
    from quotaline.plans import masters
    from quotaline.sources.tables import Inputs
    from quotaline.streaming import billings

    i = Inputs(spark, f"{data_dir}/sf0.001")
    batch = billings.batch_actuals(i.stn_billings, masters.build_customer_master(i, Plan()))
    text = plan_text(batch)
    scan = text.index("stn_billings")
    assert text.rfind("partial_sum", 0, scan) != -1, "a partial aggregate must sit above the billing scan"


def test_line_level_join_broadcasts_only_the_collected_hot_keys(spark, data_dir):
    text = plan_text(models.rep_allocation(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    # The hot keys arrive as an in-memory table, not a second aggregate over the
    # lines; the lines are then joined on key and salt.
    in_memory = text.count("Scan ExistingRDD[record_source") + text.count("LocalTableScan [record_source")
    assert in_memory == 2
    assert "_salt" in text


def test_line_level_jobs_leave_titles_unread(spark, data_dir):
    for job in (checks.audit_trace, models.approx_amount_quantiles):
        plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "billing_line_id" in plan and "product_title" not in plan
