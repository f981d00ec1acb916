"""Applying later changes to billing lines, and finding the months they change."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.config import Plan
from quotaline.functions.values import money_sum, month_of
from quotaline.operators.latest import latest_per_key
from quotaline.operators.scope import cycle_test
from quotaline.plans import masters
from quotaline.plans.marts import KEYS
from quotaline.plans.quota import sales_quota
from quotaline.plans.refresh import months_filter, performance
from quotaline.sources.publish import kept
from quotaline.sources.tables import Inputs

WITHDRAWN = "DELETE"


def apply_changes(billings: DataFrame, changes: DataFrame) -> DataFrame:
    """``billings`` after the log ``changes``: the latest change of a line decides.

    A withdrawn line has no row; any other changed line has one, with the change's
    values, whether or not it was there before. Unchanged lines keep all their rows.
    """
    latest = latest_per_key(changes, ["billing_line_id"], "change_id")
    unchanged = billings.join(latest.select("billing_line_id"), "billing_line_id", "left_anti")
    changed = latest.where(~F.col("change_type").eqNullSafe(WITHDRAWN))
    return unchanged.select(*billings.columns).unionByName(changed.select(*billings.columns))


def touched_months(billings: DataFrame, changes: DataFrame, plan: Plan = Plan()) -> list[dt.date]:
    """Months of the cycle from which a changed line goes or to which it comes: all that can change in a mart."""
    old = billings.join(changes.select("billing_line_id"), "billing_line_id", "left_semi")
    dates = old.select("transaction_date").unionByName(changes.select("transaction_date"))
    months = dates.where(cycle_test("transaction_date", plan.scope.cycle)).select(month_of("transaction_date").alias("month"))
    return sorted(r.month for r in months.distinct().collect())


def restatement_scope(inputs: Inputs, changes: DataFrame, plan: Plan = Plan()) -> DataFrame:
    """The months of the performance mart that ``changes`` alter, with the keys added, removed and changed.

    The mart is built before and after the changes, but only for the months that a
    changed line touches, and then compared key by key.
    """
    months = touched_months(inputs.stn_billings, changes, plan)
    master = kept(masters.build_customer_master(inputs, plan), "master")
    quota = sales_quota(inputs.sales_quota_excel_loaded)
    inside = lambda df, date: df.where(months_filter(months, date)) if months else df.limit(0)

    def mart(billings: DataFrame) -> DataFrame:
        lines = replace(inputs, overrides={**inputs.overrides, "stn_billings": inside(billings, "transaction_date")}, _cache={})
        return performance(lines, plan, inside(quota, "plan_month"), master)

    before, after = mart(inputs.stn_billings), mart(apply_changes(inputs.stn_billings, changes))
    both = before.withColumn("is_new", F.lit(False)).unionByName(after.withColumn("is_new", F.lit(True)))
    values = F.struct(*[c for c in before.columns if c not in KEYS])
    keys = both.groupBy(*KEYS).agg(F.max(F.when(~F.col("is_new"), values)).alias("before"), F.max(F.when(F.col("is_new"), values)).alias("after"))
    gone, fresh = F.col("after").isNull(), F.col("before").isNull()
    found = keys.groupBy("plan_month").agg(
        F.count_if(fresh).alias("n_added"), F.count_if(gone).alias("n_removed"),
        F.count_if(~fresh & ~gone & ~F.col("before").eqNullSafe(F.col("after"))).alias("n_changed"),
        money_sum("before.actual_amount_reporting").alias("actual_before"), money_sum("after.actual_amount_reporting").alias("actual_after"),
    )
    return found.where("n_added + n_removed + n_changed > 0")
