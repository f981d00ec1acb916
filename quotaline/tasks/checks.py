"""Runnable checks, reconciliation and audit jobs over the raw tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotaline.config import DEFAULT_PLAN, Plan
from quotaline.plans import allocation as A
from quotaline.plans import cascade, masters, quality
from quotaline.plans.quota import sales_quota as type_quota
from quotaline.sources.tables import Inputs


def master_contract_check(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return quality.master_contract_check(masters.build_customer_master(Inputs(spark, root), plan))


def unattributed_billings(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    i = Inputs(spark, root)
    cells = A.attributed_cells(i.stn_billings, masters.build_customer_master(i, plan), plan.scope)
    return quality.unattributed_billings(cells)


def attribution_fanout(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    i = Inputs(spark, root)
    return quality.attribution_fanout(i.stn_billings, masters.build_customer_master(i, plan), plan.scope)


def reconcile_actuals(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    i = Inputs(spark, root)
    return quality.reconcile_actuals(
        i.stn_billings, type_quota(i.sales_quota_excel_loaded), masters.build_customer_master(i, plan), plan.scope
    )


def scope_exclusions(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    i = Inputs(spark, root)
    return quality.scope_exclusions(i.stn_billings, masters.build_customer_master(i, plan), plan.scope)


def audit_trace(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    i = Inputs(spark, root)
    master = masters.build_customer_master(i, plan, with_row_ids=True)
    return quality.audit_trace(i.stn_billings, master, plan.scope)


def contract_owner_changes(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return quality.contract_owner_changes(Inputs(spark, root).erp_b_rep_contracts)


def rep_cascade(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    i = Inputs(spark, root)
    return cascade.rep_cascade(
        i.erp_a_customers, i.erp_a_invoices, i.erp_b_customers, i.erp_b_rep_contracts, plan.erp_a, rules_b=plan.erp_b
    )


def source_scan(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return quality.source_scan(spark, root)
