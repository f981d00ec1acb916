"""Runnable models: each reads the raw tables under ``root`` and returns its result.

Every function takes ``(spark, root)``, where ``root`` holds the nine raw
tables as ``{name}.parquet``, plus an optional :class:`~quotaline.config.Plan`.
They build one lazy plan; nothing runs until the caller acts on the result,
except the small pre-pass of the line-level joins that finds hot customer keys
(at most 1,000 of them) and the two report dates the territory comparison starts from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaline.config import DEFAULT_PLAN, Plan
from quotaline.plans import allocation as A
from quotaline.plans import marts as M
from quotaline.plans import bridge, masters, targets, territory
from quotaline.plans.quota import sales_quota as type_quota
from quotaline.plans.quota import validate_quota
from quotaline.sources.tables import Inputs


def customer_master_a(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    i = Inputs(spark, root)
    return masters.customer_master_a(i.erp_a_invoices, i.erp_a_customers, plan.erp_a)


def customer_master_b(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    i = Inputs(spark, root)
    return masters.customer_master_b(
        i.erp_b_invoices, i.erp_b_customers, i.erp_b_rep_contracts, i.erp_b_profit_centers, plan.erp_b
    )


def customer_master_c(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return masters.customer_master_c(Inputs(spark, root).erp_c_customer_master, plan.erp_c)


def customer_master(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return masters.build_customer_master(Inputs(spark, root), plan)


def sales_quota(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return type_quota(Inputs(spark, root).sales_quota_excel_loaded)


def quota_validate(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return validate_quota(Inputs(spark, root).sales_quota_excel_loaded)


def rep_allocation(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    i = Inputs(spark, root)
    return A.rep_allocation(
        i.stn_billings, masters.build_customer_master(i, plan), type_quota(i.sales_quota_excel_loaded), plan.scope
    )


def measures(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    """Pre-aggregated actual and quota measures of the allocation (see the allocation module)."""
    i = Inputs(spark, root)
    cells = A.attributed_cells(i.stn_billings, masters.build_customer_master(i, plan), plan.scope)
    return A.measures_from_cells(cells, type_quota(i.sales_quota_excel_loaded), plan.scope)


def rep_performance(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return M.rep_performance(measures(spark, root, plan))


def monthly_by_source(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return M.monthly_by_source(measures(spark, root, plan))


def actual_quota_pivot(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return M.actual_quota_pivot(M.monthly_by_source(measures(spark, root, plan)), plan.scope)


def attainment_ratio(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    pivot = actual_quota_pivot(spark, root, plan)
    return M.with_attainment(pivot).select(*M.KEYS, "attainment_pct")


def regional_rollup(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return M.regional_rollup(measures(spark, root, plan))


def cross_source_reps(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return M.cross_source_reps(measures(spark, root, plan), plan.scope)


def approx_distinct_customers(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    i = Inputs(spark, root)
    cells = A.attributed_cells(i.stn_billings, masters.build_customer_master(i, plan), plan.scope)
    return M.approx_distinct_customers(cells)


def approx_amount_quantiles(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    i = Inputs(spark, root)
    actual = A.actual_rows(i.stn_billings, masters.build_customer_master(i, plan), plan.scope)
    return M.approx_amount_quantiles(actual)


def union_actuals_quota(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    """Billing lines and typed quota rows stacked into one tagged fact, unfiltered."""
    i = Inputs(spark, root)
    lines = i.stn_billings.select(
        "record_source",
        F.col("transaction_date").alias("event_date"),
        F.lit(None).cast("string").alias("sales_rep"),
        F.lit(None).cast("string").alias("sub_region"),
        F.col("amount_net_reporting").alias("total_amount_reporting"),
        F.lit(None).cast("decimal(38,9)").alias("quota_amount_reporting"),
    )
    quota = A.quota_allocation_rows(type_quota(i.sales_quota_excel_loaded), plan.scope, cycle_only=False)
    return lines.unionByName(quota.select(*lines.columns))


def attainment_trend(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return M.attainment_trend(rep_performance(spark, root, plan))


def quota_coverage(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return M.quota_coverage(measures(spark, root, plan), plan.scope)


def _reported(spark: SparkSession, root: str, plan: Plan) -> Inputs:
    """The inputs with the contract log as of the end of the fiscal cycle.

    Contracts dated weeks ahead would otherwise pass for the latest load. They are
    left out of both states that are compared.
    """
    i = Inputs(spark, root)
    log = territory.contracts_as_of(i.erp_b_rep_contracts, plan.scope.cycle.end)
    return Inputs(spark, root, overrides={"erp_b_rep_contracts": log})


def territory_change_impact(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    """Actuals per rep with the contract log before and after its latest weekly load of the cycle."""
    i = _reported(spark, root, plan)
    previous, latest = territory.latest_load_dates(i.erp_b_rep_contracts)
    return territory.territory_change_impact(i, previous, latest, plan)


def customer_rep_moves(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    """ERP_B customers whose rep changes with the cycle's latest weekly contract load, with their billed amount."""
    i = _reported(spark, root, plan)
    previous, latest = territory.latest_load_dates(i.erp_b_rep_contracts)
    return territory.customer_rep_moves(i, previous, latest, plan)


def quota_pacing(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    """How each rep stands for the cycle to date and what every month left must bring."""
    return M.quota_pacing(rep_performance(spark, root, plan), plan.scope)


def actuals_bridge(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    """Each rep's change in actuals since the month before, by volume, product mix, price and range."""
    i = Inputs(spark, root)
    return bridge.actuals_bridge(bridge.product_cells(i.stn_billings, masters.build_customer_master(i, plan), plan.scope), plan.scope)


def customer_targets(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    """Each rep's monthly quota split over the rep's customers by last year's billings."""
    i = Inputs(spark, root)
    billed = targets.billed_in_year_before(i.stn_billings, plan.scope)
    return targets.customer_targets(rep_performance(spark, root, plan), masters.build_customer_master(i, plan), billed)
