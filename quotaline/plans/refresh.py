"""Scheduled jobs: publish a layer, rebuild every layer, restate chosen months.

Layers are written with :mod:`quotaline.sources.publish`, so a reader sees a
layer either before or after a run, never in between. A full refresh names
its versions after its run id and each layer reads its upstream layer *of the
same run*; a rerun of a stopped run skips the layers already complete and
rebuilds only from the failed one, without duplicating output.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaline.config import Plan
from quotaline.functions.values import month_of
from quotaline.plans import allocation as A
from quotaline.plans import marts as M
from quotaline.plans import masters
from quotaline.plans.quota import accepted_quota, rejected_quota, sales_quota, validate_quota
from quotaline.sources import publish as P
from quotaline.sources.schemas import PERFORMANCE
from quotaline.sources.tables import Inputs

PERFORMANCE_MART = "rep_performance"


def performance(inputs: Inputs, plan: Plan, quota: DataFrame | None = None, master: DataFrame | None = None) -> DataFrame:
    """The performance mart from raw inputs, optionally with a given quota and master."""
    master = master if master is not None else masters.build_customer_master(inputs, plan)
    quota = quota if quota is not None else sales_quota(inputs.sales_quota_excel_loaded)
    cells = A.attributed_cells(inputs.stn_billings, master, plan.scope)
    return M.rep_performance(A.measures_from_cells(cells, quota, plan.scope))


def layer_publish(df: DataFrame, base: str, name: str = PERFORMANCE_MART) -> DataFrame:
    """Publish ``df`` as the newest version of ``name``, partitioned by month, and read it back."""
    return P.publish(df, base, name, partition_by=("plan_month",)).select(*PERFORMANCE.fieldNames())


# Full refresh ------------------------------------------------------------------------------------

LAYERS = (
    "quota_quarantine",
    "sales_quota_loaded",
    "customer_master_a",
    "customer_master_b",
    "customer_master_c",
    "customer_master",
    "rep_allocation",
    PERFORMANCE_MART,
)

INPUT_FILES = "input_files"


def full_refresh(
    spark: SparkSession,
    inputs: Inputs,
    base: str,
    plan: Plan = Plan(),
    run_id: str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Validate the quota, rebuild masters, allocation and mart; return the published mart.

    ``run_id`` names this run's versions; rerunning with the same id resumes
    after the last complete layer. ``stop_after`` ends the run after the named
    layer with :class:`RefreshStopped`, as a scheduler's stop would. A run records
    the input files it starts from and compares them again before it commits a layer,
    so that its layers all come from the same inputs. If files have changed, it stops
    (:class:`InputsChanged`) and readers keep the layers of the run before.
    """
    run_id = run_id or f"run={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"

    def layer(name: str, build, partition_by=()) -> DataFrame:
        done = P.published_or_none(spark, base, name, run_id)
        if done is None:
            P.write_version(build(), base, name, run_id, partition_by, check=unchanged)
            done = P.published_or_none(spark, base, name, run_id)
        if stop_after == name:
            raise RefreshStopped(name)
        return done

    unchanged = lambda: _same_inputs(spark, inputs, base, run_id)
    unchanged()
    validated = validate_quota(inputs.sales_quota_excel_loaded)
    layer("quota_quarantine", lambda: rejected_quota(validated))
    loaded = layer("sales_quota_loaded", lambda: accepted_quota(validated))
    quota = sales_quota(loaded)
    ma = layer("customer_master_a", lambda: masters.customer_master_a(inputs.erp_a_invoices, inputs.erp_a_customers, plan.erp_a))
    mb = layer(
        "customer_master_b",
        lambda: masters.customer_master_b(
            inputs.erp_b_invoices, inputs.erp_b_customers, inputs.erp_b_rep_contracts,
            inputs.erp_b_profit_centers, plan.erp_b,
        ),
    )
    mc = layer("customer_master_c", lambda: masters.customer_master_c(inputs.erp_c_customer_master, plan.erp_c))
    master = layer("customer_master", lambda: masters.customer_master(ma, mb, mc))
    allocation = layer(
        "rep_allocation",
        lambda: A.rep_allocation(inputs.stn_billings, master, quota, plan.scope, count_matches=True).withColumn(
            "plan_month", month_of("event_date")
        ),
        partition_by=("plan_month",),
    )
    # The mart adds up the allocation just published, so the two always agree.
    mart = layer(
        PERFORMANCE_MART,
        lambda: M.rep_performance(A.measures_from_allocation(allocation, plan.scope)),
        partition_by=("plan_month",),
    )
    return mart.select(*PERFORMANCE.fieldNames())


def _same_inputs(spark: SparkSession, inputs: Inputs, base: str, run_id: str) -> None:
    files = inputs.files()
    if files is None:
        return
    known = P.published_or_none(spark, base, INPUT_FILES, run_id)
    if known is None:
        P.write_version(files, base, INPUT_FILES, run_id)
    elif not files.exceptAll(known).union(known.exceptAll(files)).isEmpty():
        raise InputsChanged(f"input files changed since {run_id} started; refresh under a new run id")


class InputsChanged(Exception):
    """A refresh cannot go on, because its input files are no longer those it started from."""


class RefreshStopped(Exception):
    """A refresh ended on request after the named layer; rerun with the same run id to resume."""


# Restatement -------------------------------------------------------------------------------------


@contextmanager
def _session_conf(spark: SparkSession, key: str, value: str):
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def create_mart_table(spark: SparkSession, table: str, location: str, mart: DataFrame) -> DataFrame:
    """Store ``mart`` at ``location`` partitioned by month and register it as ``table``."""
    P.month_column_first(mart.select(*PERFORMANCE.fieldNames())).write.mode("errorifexists").partitionBy(
        "plan_month"
    ).parquet(location)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in PERFORMANCE.fields if f.name != "plan_month")
    spark.sql(
        f"CREATE TABLE {table} ({cols}, plan_month date) USING parquet PARTITIONED BY (plan_month) "
        f"LOCATION '{location}'"
    )
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(table)


def months_filter(months: Iterable[dt.date], date_col: str) -> F.Column:
    """Rows whose month is among ``months``, with a date range Parquet can skip on."""
    months = sorted(set(months))
    last = months[-1]
    after_last = dt.date(last.year + (last.month == 12), last.month % 12 + 1, 1)
    col = F.col(date_col)
    return (col >= F.lit(months[0])) & (col < F.lit(after_last)) & month_of(col).isin(*months)


def restate_periods(
    spark: SparkSession, inputs: Inputs, table: str, months: Iterable[dt.date], plan: Plan = Plan()
) -> DataFrame:
    """Rebuild only the chosen months of the stored mart ``table`` from the current inputs.

    Chosen months are replaced by dynamic partition overwrite; a chosen month
    that now has no rows is emptied by a static overwrite with no rows. Other
    partitions are not touched. Only lines and quota of the chosen months are
    read.
    """
    months = sorted(set(months))
    if not months:
        return spark.table(table)
    lines = inputs.stn_billings.where(months_filter(months, "transaction_date"))
    quota = sales_quota(inputs.sales_quota_excel_loaded).where(months_filter(months, "plan_month"))
    master = masters.build_customer_master(inputs, plan)
    cells = A.attributed_cells(lines, master, plan.scope)
    fresh = M.rep_performance(A.measures_from_cells(cells, quota, plan.scope))
    # Cut the lineage: the rows are written once and the months present are read from them.
    staged = P.publish(P.month_column_first(fresh), P.workspace(spark), f"restate_{table}")
    present = {r.plan_month for r in staged.select("plan_month").distinct().collect()}
    columns = spark.table(table).columns
    with _session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        if present:
            staged.select(*columns).write.insertInto(table, overwrite=True)
        empty = [m for m in months if m not in present]
        if empty:
            view = f"_no_rows_{uuid.uuid4().hex[:8]}"
            spark.createDataFrame([], PERFORMANCE).drop("plan_month").createOrReplaceTempView(view)
            value_cols = ", ".join(f"`{c}`" for c in columns if c != "plan_month")
            for m in empty:
                spark.sql(
                    f"INSERT OVERWRITE TABLE {table} PARTITION (plan_month = DATE'{m.isoformat()}') "
                    f"SELECT {value_cols} FROM {view}"
                )
            spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*PERFORMANCE.fieldNames())
