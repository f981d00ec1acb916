"""Performance marts: actual against quota per month, territory and rep.

Every mart here groups *measures* (see :mod:`quotaline.plans.allocation`):
one row per source, month, sub-region and rep with actual and quota amounts.
The measures come either from pre-aggregated cells (the fast path used by the
jobs) or from a line-level allocation fact; the marts give the same rows for
both because sums are exact decimals.

Each mart is a single aggregate, so Spark plans one partial (map-side) and one
final aggregation over data no larger than months x reps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaline.config import Scope
from quotaline.functions.values import AMOUNT, MONEY, money_sum, ratio

KEYS = ["plan_month", "sub_region", "sales_rep"]


def _is_quota(scope: Scope):
    return F.coalesce(F.col("record_source") == scope.quota_source, F.lit(False))


def monthly_by_source(measures: DataFrame) -> DataFrame:
    """Actual and quota per month, sub-region, rep and source; NULL keys are groups."""
    return measures.groupBy(*KEYS, "record_source").agg(
        money_sum("actual").alias("actual_amount_reporting"),
        money_sum("quota").alias("quota_amount_reporting"),
    )


def actual_quota_pivot(monthly: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Actual (non-quota sources) and quota side by side per month, sub-region and rep."""
    q = _is_quota(scope)
    zero = F.lit(0).cast(MONEY)
    return monthly.groupBy(*KEYS).agg(
        money_sum(F.when(~q, F.col("actual_amount_reporting")).otherwise(zero)).alias("actual_amount_reporting"),
        money_sum(F.when(q, F.col("quota_amount_reporting")).otherwise(zero)).alias("quota_amount_reporting"),
    )


def with_attainment(df: DataFrame) -> DataFrame:
    """Adds ``attainment_pct``: actual / quota as a ratio to 9 decimals, NULL for zero quota."""
    return df.withColumn("attainment_pct", ratio("actual_amount_reporting", "quota_amount_reporting"))


def rep_performance(measures: DataFrame) -> DataFrame:
    """The flagship mart: one conditional aggregate per month, sub-region and rep.

    Equal to :func:`actual_quota_pivot` over :func:`monthly_by_source`, without
    the second shuffle that stacking the two aggregates would plan.
    """
    agg = measures.groupBy(*KEYS).agg(
        money_sum("actual").alias("actual_amount_reporting"),
        money_sum("quota").alias("quota_amount_reporting"),
    )
    return with_attainment(agg).select(
        *KEYS, "actual_amount_reporting", "quota_amount_reporting", "attainment_pct"
    )


LEVELS = ("rep", "sub_region", "region")


def regional_rollup(measures: DataFrame) -> DataFrame:
    """Monthly totals at rep, sub-region and region level, attainment recomputed per row.

    One pass with grouping sets; ``grouping`` tells a subtotal from a real
    NULL sub-region or rep.
    """
    sets = [
        ["plan_month", "pl_region_l1", "sub_region", "sales_rep"],
        ["plan_month", "pl_region_l1", "sub_region"],
        ["plan_month", "pl_region_l1"],
    ]
    agg = measures.groupingSets(sets, "plan_month", "pl_region_l1", "sub_region", "sales_rep").agg(
        money_sum("actual").alias("actual_amount_reporting"),
        money_sum("quota").alias("quota_amount_reporting"),
        F.grouping("sub_region").alias("_g_sub"),
        F.grouping("sales_rep").alias("_g_rep"),
    )
    level = F.when(F.col("_g_rep") == 0, "rep").when(F.col("_g_sub") == 0, "sub_region").otherwise("region")
    return with_attainment(agg.withColumn("level", level)).select(
        "plan_month", "level", "pl_region_l1", "sub_region", "sales_rep",
        "actual_amount_reporting", "quota_amount_reporting", "attainment_pct",
    )


def cross_source_reps(measures: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Per rep: actuals by source ERP, their total and how many ERPs the rep sells through."""
    actual = measures.where(~_is_quota(scope))
    zero = F.lit(0).cast(MONEY)
    named = {
        "actual_erp_a": "ERP_A",
        "actual_erp_b": "ERP_B",
        "actual_erp_c": "ERP_C",
        "actual_erp_global": scope.global_source,
    }
    sums = [
        money_sum(F.when(F.col("record_source") == src, F.col("actual")).otherwise(zero)).alias(name)
        for name, src in named.items()
    ]
    # The total is its own exact sum: adding four decimal(38,9) columns would
    # make Spark drop fraction digits to stay within 38 digits of precision.
    total = money_sum(
        F.when(F.col("record_source").isin(*named.values()), F.col("actual")).otherwise(zero)
    ).alias("actual_total")
    return actual.groupBy("sales_rep").agg(
        *sums, total, F.count_distinct("record_source").cast("int").alias("n_sources")
    )


def approx_distinct_customers(cells: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers billed per month and rep, with the exact line count.

    HyperLogLog++ sketches merge map-side, so a hot rep costs no more than any
    other; ``rsd`` 0.01 keeps estimates well inside 5% of the exact count.
    """
    return cells.groupBy("plan_month", "sales_rep").agg(
        F.approx_count_distinct("bill_to_customer_number", rsd).cast("long").alias("approx_customers"),
        F.sum("n_lines").cast("long").alias("n_lines"),
    )


def approx_amount_quantiles(actual: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per sub-region.

    ``actual`` holds line-level allocation rows. The quantile sketch is a
    partial aggregate, so no group is ever collected into one task; with
    ``accuracy`` 10,000 the rank error is at most 0.01% of the group size.
    """
    amounts = actual.where(F.col("total_amount_reporting").isNotNull())
    qs = F.percentile_approx("total_amount_reporting", [0.5, 0.9], accuracy)
    agg = amounts.groupBy("sub_region").agg(F.count(F.lit(1)).alias("n_lines"), qs.alias("_q"))
    return agg.select(
        "sub_region",
        "n_lines",
        F.col("_q")[0].cast(MONEY).alias("p50_amount_reporting"),
        F.col("_q")[1].cast(MONEY).alias("p90_amount_reporting"),
    )


# Differences of two decimal(38, 9) values would lose a fraction digit in Spark;
# amounts and ratios stay below 10^28, so the operands fit decimal(37, 9).
_NARROW = "decimal(37,9)"


def minus(a: str, b: str) -> F.Column:
    return (F.col(a).cast(_NARROW) - F.col(b).cast(_NARROW)).cast(MONEY)


def attainment_trend(performance: DataFrame) -> DataFrame:
    """Month-over-month change of actual and attainment per rep and sub-region.

    ``performance`` is the flagship mart. Each row is paired with the same
    rep's row of the previous calendar month (NULL rep or sub-region are
    groups); without one, the previous values and changes are NULL. The window
    per rep holds at most one row per month, so its size is bounded by the
    calendar, not by the data.
    """
    w = Window.partitionBy("sub_region", "sales_rep").orderBy("plan_month")
    before = F.lag(F.struct("plan_month", "actual_amount_reporting", "attainment_pct")).over(w)
    paired = performance.withColumn("_before", before).withColumn(
        "_before",
        F.when(F.add_months(F.col("_before.plan_month"), 1) == F.col("plan_month"), F.col("_before")),
    )
    return paired.select(
        *KEYS,
        "actual_amount_reporting",
        "attainment_pct",
        F.col("_before.actual_amount_reporting").alias("previous_actual_amount_reporting"),
        F.col("_before.attainment_pct").alias("previous_attainment_pct"),
    ).select(
        "*",
        minus("actual_amount_reporting", "previous_actual_amount_reporting").alias("actual_change"),
        minus("attainment_pct", "previous_attainment_pct").alias("attainment_change"),
    )


def quota_coverage(measures: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Months, sub-regions and reps with actuals but no quota row, or quota rows but no actuals.

    These are the holes to fill in the plan before payout: a rep selling
    without a quota has no attainment, and a quota nobody sold against may be
    a mistyped rep or sub-region. One partial aggregate over the measures.
    """
    q = _is_quota(scope)
    agg = measures.groupBy(*KEYS).agg(
        F.sum(F.when(~q, F.col("n_lines")).otherwise(0)).cast("long").alias("actual_rows"),
        F.sum(F.when(q, F.col("n_lines")).otherwise(0)).cast("long").alias("quota_rows"),
        money_sum("actual").alias("actual_amount_reporting"),
        money_sum("quota").alias("quota_amount_reporting"),
    )
    gap = F.when(F.col("quota_rows") == 0, F.lit("no_quota")).when(F.col("actual_rows") == 0, F.lit("no_actuals"))
    return agg.select(*KEYS, gap.alias("gap"), "actual_rows", "quota_rows",
                      "actual_amount_reporting", "quota_amount_reporting").where(F.col("gap").isNotNull())


def quota_pacing(performance: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Where each rep stands after every month of the cycle, and what each month left must bring.

    One row per sub-region and rep found in any month and each month of the cycle.
    ``needed_per_month`` spreads the quota not yet reached over the months after
    ``plan_month``; it is negative once the quota is exceeded and NULL in the last month.
    """
    months = F.sequence(F.lit(scope.cycle.start), F.lit(scope.cycle.end), F.expr("interval 1 month"))
    # Every row of the mart counts in all months from its own on.
    spread = performance.withColumnRenamed("plan_month", "month").withColumn("plan_month", F.explode(months))
    reached = lambda c: money_sum(F.when(F.col("month") <= F.col("plan_month"), F.col(c)))
    paced = spread.groupBy("plan_month", "sub_region", "sales_rep").agg(
        reached("actual_amount_reporting").alias("actual_to_date"), reached("quota_amount_reporting").alias("quota_to_date"),
        money_sum("quota_amount_reporting").alias("cycle_quota"),
    )
    left = F.months_between(F.trunc(F.lit(scope.cycle.end), "month"), "plan_month").cast(AMOUNT)
    paced = paced.withColumns({"_missing": F.col("cycle_quota").cast(AMOUNT) - F.col("actual_to_date").cast(AMOUNT), "_left": left})
    return paced.select(
        *KEYS, "actual_to_date", "quota_to_date", ratio("actual_to_date", "quota_to_date").alias("attainment_to_date"),
        "cycle_quota", ratio("_missing", "_left").alias("needed_per_month"),
    )
