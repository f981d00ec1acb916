"""Splitting each rep's monthly quota over the rep's customers, to the last cent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.config import Scope
from quotaline.functions.values import MONEY, money_sum
from quotaline.operators.running import in_blocks, with_earlier

TERRITORY = ["sub_region", "sales_rep"]
CUSTOMER = ["record_source", "bill_to_customer_number"]
WHOLE = "decimal(38,0)"


def billed_in_year_before(billings: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Each customer's billings of the covered segment in the year before the cycle, where they are above 0."""
    first, last = (F.add_months(F.lit(day), -12) for day in (scope.cycle.start, scope.cycle.end))
    lines = billings.where((F.col("business_unit") == scope.segment) & F.col("transaction_date").between(first, last))
    return lines.groupBy(*CUSTOMER).agg(money_sum("amount_net_reporting").alias("billed_last_year")).where("billed_last_year > 0")


def customer_targets(performance: DataFrame, master: DataFrame, billed: DataFrame) -> DataFrame:
    """The quota of every month and territory divided among its customers in proportion to last year's billings.

    Amounts are whole cents (0.01): each share is rounded down, and the cents left over
    go one each to the largest fractions cut off, ties by source and number. So targets
    add up to the rounded quota. A quota without such customers stays whole, in one row
    without a customer. A quota in cents times a customer's billings stays below 10^29.
    """
    territory = F.struct(*TERRITORY).alias("territory")  # as one value, NULL equals NULL
    quotas = performance.where("quota_amount_reporting > 0").select(
        territory, "plan_month", (F.round("quota_amount_reporting", 2) * 100).cast(WHOLE).alias("cents")
    )
    owned = master.select(*CUSTOMER, territory).distinct().join(billed, CUSTOMER)
    owned = owned.withColumn("weight", (F.col("billed_last_year").cast("decimal(28,9)") * 1_000_000_000).cast(WHOLE))
    totals = owned.groupBy("territory").agg(F.sum("weight").cast(WHOLE).alias("total"))
    shared = quotas.join(totals, "territory").join(owned, "territory")
    product = (F.col("cents") * F.col("weight")).cast(WHOLE)
    shared = shared.withColumn("product", product).withColumn("cut", (F.col("product") % F.col("total")).cast(WHOLE))
    shared = shared.withColumn("share", ((F.col("product") - F.col("cut")) / F.col("total")).cast(WHOLE))
    # The fractions cut off add up to the number of cents left over.
    shared = shared.withColumns({"quota": F.struct("territory", "plan_month"), "_cut": -F.col("cut"), "one": F.lit(1).cast("long")})
    order = ["_cut", *CUSTOMER]
    blocks = in_blocks(shared, ["quota"], order, "shares")
    left = blocks.groupBy("quota").agg((F.max("cents") - F.sum("share")).cast(WHOLE).alias("left"))
    ranked = with_earlier(blocks, ["quota"], order, sums={"before": "one"}).join(left, "quota")
    cents = F.col("share") + F.when(F.col("before") < F.col("left"), 1).otherwise(0)
    money = lambda value: (value.cast("decimal(28,0)") * F.expr("0.01BD")).cast(MONEY)
    targets = ranked.select("plan_month", "territory.*", *CUSTOMER, "billed_last_year", money(cents).alias("target_amount"))
    whole = quotas.join(totals, "territory", "left_anti").select("plan_month", "territory.*", money(F.col("cents")).alias("target_amount"))
    return targets.unionByName(whole, allowMissingColumns=True)
