"""Runnable reviews of credit, quota and lost billings over the raw tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotaline.config import DEFAULT_PLAN, Plan
from quotaline.plans import backfill, identity, labels, masters, reviews, settlement
from quotaline.plans.quota import sales_quota
from quotaline.sources.tables import Inputs, read_changes, read_source
from quotaline.tasks import models


def double_count_impact(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    """How far repeated deliveries and duplicate master rows overstate each rep's actuals."""
    i = Inputs(spark, root)
    master = masters.build_customer_master(i, plan, with_row_ids=True)
    return reviews.double_count_impact(models.rep_performance(spark, root, plan), i.stn_billings, master, plan.scope)


def rep_credit_at_sale(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    """Who owned each ERP_B customer when it was invoiced, against the rep credited today."""
    i = Inputs(spark, root)
    master = masters.build_customer_master(i, plan)
    return reviews.rep_credit_at_sale(i.stn_billings, master, i.erp_b_rep_contracts, plan.scope, plan.erp_b)


def recoverable_billings(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    """Billings that lack a rep only because of stray white space or letter case."""
    i = Inputs(spark, root)
    return reviews.recoverable_billings(i.stn_billings, masters.build_customer_master(i, plan), plan.scope)


def quota_restatement_diff(spark: SparkSession, root: str) -> DataFrame:
    """The loaded quota against the export uploaded again, before the latter is published."""
    restated = read_source(spark, "sales_quota_excel_restated", root, layout="sales_quota_excel_loaded")
    return reviews.quota_restatement_diff(
        sales_quota(Inputs(spark, root).sales_quota_excel_loaded), sales_quota(restated)
    )


def rep_leaderboard(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    """The reps of each month and sub-region, best attainment first."""
    return reviews.rep_leaderboard(models.rep_performance(spark, root, plan))


def customer_identity(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    """The customer numbers of the three ERPs, grouped by real customer."""
    return identity.customer_identity(Inputs(spark, root), plan.erp_a)


def rep_label_repair(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    """Misspelt rep names in the quota export and the contract log, with the rep meant."""
    i = Inputs(spark, root)
    return labels.rep_label_repair(i.sales_quota_excel_loaded, i.erp_b_rep_contracts, plan)


def credit_note_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Which earlier sales each credit offsets, and what is left uncovered."""
    return settlement.credit_settlements(Inputs(spark, root).stn_billings)


def restatement_scope(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    """The months of the performance mart that the log of later billing changes alters."""
    return backfill.restatement_scope(Inputs(spark, root), read_changes(spark, root), plan)
