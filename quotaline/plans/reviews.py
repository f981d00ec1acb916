"""Reviews before payout: double counting, credit at the time of sale, lost billings, restated quota, ranks.

Billing lines are summed per customer and day or month before any join or window,
so a customer with most of the lines becomes a few rows per map task. What
a window then sorts per customer or sub-region is bounded by the calendar or by
the number of reps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaline.config import ErpBRules, Scope
from quotaline.functions import rules as R
from quotaline.functions.text import clean_upper
from quotaline.functions.values import month_of, money_sum, ratio, zero_if_null
from quotaline.operators.latest import latest_per_key
from quotaline.operators.scope import billed_scope, in_cycle, region_test
from quotaline.plans.allocation import MASTER_KEYS, attribute
from quotaline.plans.marts import KEYS, minus


def rep_leaderboard(performance: DataFrame) -> DataFrame:
    """Reps of each month and sub-region ranked by attainment, then actual, then name; no shared ranks."""
    w = Window.partitionBy("plan_month", "sub_region").orderBy(
        F.desc_nulls_last("attainment_pct"), F.desc("actual_amount_reporting"), F.asc_nulls_last("sales_rep")
    )
    return performance.select(
        *KEYS, F.row_number().over(w).alias("rank"), "actual_amount_reporting", "quota_amount_reporting", "attainment_pct"
    )


def quota_restatement_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Two typed quotas side by side per month, sub-region and rep; a side without the row is NULL."""
    amount = F.col("quota_amount_reporting")
    both = before.withColumn("restated", F.lit(False)).unionByName(after.withColumn("restated", F.lit(True)))
    return both.groupBy(month_of("plan_month").alias("plan_month"), "sub_region", "sales_rep").agg(
        F.sum(F.when(~F.col("restated"), amount)).alias("quota_before"),
        F.sum(F.when(F.col("restated"), amount)).alias("quota_after"),
        money_sum(F.when(F.col("restated"), amount).otherwise(-amount)).alias("change_amount"),
    )


def double_count_impact(
    performance: DataFrame, billings: DataFrame, master_with_row_ids: DataFrame, scope: Scope = Scope()
) -> DataFrame:
    """The performance mart beside what it would be if every billing line counted once.

    Repeated deliveries of a line collapse to one, and a line matching several
    master rows follows the one with the latest inclusion date.
    """
    lines = billed_scope(billings, scope).select(
        "billing_line_id", *MASTER_KEYS, month_of("transaction_date").alias("plan_month"), "amount_net_reporting"
    )
    cells = lines.distinct().groupBy(*MASTER_KEYS, "plan_month").agg(money_sum("amount_net_reporting").alias("amount"))
    owner = latest_per_key(master_with_row_ids, MASTER_KEYS, "inclusion_date", ["decided_by_row_id"])
    once = (
        attribute(cells, owner)
        .where(region_test(F.col("record_source"), F.col("sales_rep"), scope))
        .groupBy(*KEYS).agg(money_sum("amount").alias("counted_once_amount"))
        .withColumnsRenamed({k: f"once_{k}" for k in KEYS})
    )
    same_cell = [F.col(k).eqNullSafe(F.col(f"once_{k}")) for k in KEYS]
    compared = performance.join(once, same_cell, "left").withColumn(
        "counted_once_amount", zero_if_null("counted_once_amount")
    )
    return compared.select(
        *KEYS,
        "actual_amount_reporting",
        "quota_amount_reporting",
        "counted_once_amount",
        minus("actual_amount_reporting", "counted_once_amount").alias("overstated_amount"),
        ratio("counted_once_amount", "quota_amount_reporting").alias("attainment_once_pct"),
    )


def rep_credit_at_sale(
    billings: DataFrame,
    master: DataFrame,
    contracts: DataFrame,
    scope: Scope = Scope(),
    rules: ErpBRules = ErpBRules(),
    source: str = "ERP_B",
) -> DataFrame:
    """In-scope ERP_B lines by the rep who owned the customer on the invoice date and the rep credited today.

    The contract in force is the latest one reported on or before the invoice
    date. Lines and contracts are first brought to one row per customer and day,
    so the window that carries contracts forward sorts at most two rows a day.
    Lines that no master row matches have neither rep.
    """
    day, customer = F.col("day"), F.col("bill_to_customer_number")
    billed = (
        billed_scope(billings, scope).where(F.col("record_source") == source)
        .groupBy(*MASTER_KEYS, F.col("transaction_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_lines"), money_sum("amount_net_reporting").alias("amount"))
    )
    reported = (
        contracts.where(F.col("report_date").isNotNull() & F.col("customer_id_norm").isNotNull())
        .groupBy(F.col("customer_id_norm").alias("bill_to_customer_number"), F.col("report_date").alias("day"))
        .agg(F.max(F.struct("source_row_id", "account_owner")).alias("contract"))
    )
    # On one day the contract comes first: it is in force for that day's lines.
    past = Window.partitionBy(customer).orderBy(day, F.col("n_lines").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    timeline = billed.unionByName(reported, allowMissingColumns=True)
    owned = timeline.withColumn("contract", F.last("contract", ignorenulls=True).over(past)).where("n_lines IS NOT NULL")
    credited = attribute(owned, master.withColumn("known", F.lit(True)), extra=("known",))
    at_sale = F.when(F.col("known"), R.rep_by_contract(F.col("contract.account_owner"), rules))
    return credited.groupBy(
        month_of("day").alias("plan_month"), at_sale.alias("rep_at_sale"), F.col("sales_rep").alias("current_rep")
    ).agg(F.sum("n_lines").alias("n_lines"), money_sum("amount").alias("amount_reporting"))


def recoverable_billings(billings: DataFrame, master: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """In-cycle billings without a rep that white space or letter case alone keeps from one.

    One row per source, business unit and customer number as stored, with the
    territory they belong to where the master names only one.
    """
    stored = ["record_source", "business_unit", "bill_to_customer_number"]
    groups = in_cycle(billings, "transaction_date", scope.cycle).groupBy(*stored).agg(
        F.count(F.lit(1)).alias("n_lines"), money_sum("amount_net_reporting").alias("amount_reporting")
    )
    attributed = master.select(*MASTER_KEYS).distinct().withColumn("business_unit", F.lit(scope.segment))
    groups = groups.join(attributed, stored, "left_anti")

    def cleaned(source: Column, number: Column) -> list[Column]:
        return [source.alias("clean_source"), number.alias("clean_number")]

    number = clean_upper("bill_to_customer_number")
    territories = (
        master.where(number != "")
        .select(*cleaned(F.col("record_source"), number), F.struct("sales_rep", "sub_region").alias("territory"))
        .distinct().groupBy("clean_source", "clean_number")
        .agg(F.count(F.lit(1)).alias("n_territories"), F.min("territory").alias("territory"))
    )
    in_scope = (clean_upper("business_unit") == scope.segment) & clean_upper("record_source").isin(*scope.owned_sources)
    found = groups.where(in_scope).select("*", *cleaned(clean_upper("record_source"), number)).join(
        territories, ["clean_source", "clean_number"]
    )
    only = F.when(F.col("n_territories") == 1, F.col("territory"))
    return found.select(
        *stored, "n_lines", "amount_reporting", "n_territories",
        only["sales_rep"].alias("sales_rep"), only["sub_region"].alias("sub_region"),
    )
