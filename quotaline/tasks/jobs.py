"""Runnable publishing jobs over the raw tables under ``root``.

Their outputs go to the session's shared folder (``spark.checkpoint.dir``, see
:func:`quotaline.sources.publish.workspace`); each returns what it published,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotaline.config import DEFAULT_PLAN, Plan
from quotaline.plans import allocation, masters, refresh, summaries
from quotaline.plans.backfill import apply_changes
from quotaline.plans.quota import accepted_quota, rejected_quota
from quotaline.sources.publish import publish, workspace
from quotaline.sources.tables import Inputs, read_changes
from quotaline.tasks import models


def layer_publish(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    """Publish the performance mart under its stable name and read it back."""
    mart = refresh.performance(Inputs(spark, root), plan)
    return refresh.layer_publish(mart, f"{workspace(spark)}/published")


def full_refresh(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN, run_id: str | None = None) -> DataFrame:
    """Validate the quota export and rebuild every layer from the raw tables."""
    return refresh.full_refresh(spark, Inputs(spark, root), f"{workspace(spark)}/refresh", plan, run_id)


def _published(df: DataFrame, name: str) -> DataFrame:
    return publish(df, f"{workspace(df.sparkSession)}/published", name)


def customer_master_a(spark: SparkSession, root: str) -> DataFrame:
    """Publish the ERP_A master for the conformed one."""
    return _published(models.customer_master_a(spark, root), "customer_master_a")


def customer_master_b(spark: SparkSession, root: str) -> DataFrame:
    """Publish the ERP_B master for the conformed one."""
    return _published(models.customer_master_b(spark, root), "customer_master_b")


def customer_master_c(spark: SparkSession, root: str) -> DataFrame:
    """Publish the ERP_C master for the conformed one."""
    return _published(models.customer_master_c(spark, root), "customer_master_c")


def customer_master(spark: SparkSession, root: str) -> DataFrame:
    """Publish the conformed master for the allocation."""
    return _published(models.customer_master(spark, root), "customer_master")


def sales_quota(spark: SparkSession, root: str) -> DataFrame:
    """Publish the typed quota for the allocation."""
    return _published(models.sales_quota(spark, root), "sales_quota")


def quota_validate(spark: SparkSession, root: str) -> DataFrame:
    """Check the quota export, publish its clean rows and put the others in the quarantine table."""
    checked = _published(models.quota_validate(spark, root), "quota_checked")
    _published(accepted_quota(checked), "sales_quota_loaded")
    _published(rejected_quota(checked), "quota_quarantine")
    return checked


def rep_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Publish the allocation fact for the marts."""
    return _published(models.rep_allocation(spark, root), "rep_allocation")


def rep_performance(spark: SparkSession, root: str) -> DataFrame:
    """Publish the performance mart for the dashboard."""
    return _published(models.rep_performance(spark, root), "rep_performance")


def billings_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Publish the billing lines with all late, corrected and withdrawn ones applied."""
    return _published(apply_changes(Inputs(spark, root).stn_billings, read_changes(spark, root)), "stn_billings")


def period_summaries(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    """Store monthly billing summaries per rep and derive quarters and the cycle from them alone."""
    i = Inputs(spark, root)
    actuals = allocation.actual_rows(i.stn_billings, masters.build_customer_master(i, plan), plan.scope)
    return summaries.period_summaries(_published(summaries.monthly_summaries(actuals), "monthly_summaries"), plan.scope)
