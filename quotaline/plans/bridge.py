"""Explaining the change in a rep's actuals from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.config import Scope
from quotaline.functions.values import AMOUNT, MONEY, money_sum, month_of, proportion
from quotaline.operators.scope import billed_scope, region_test
from quotaline.plans.allocation import attribute_lines
from quotaline.plans.marts import KEYS


def product_cells(billings: DataFrame, master: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """In-scope billings summed per month, sub-region, rep and product: ``amount`` and ``quantity``.

    Lines are added up per customer and product before the attribution join.
    """
    cells = billed_scope(billings, scope).groupBy(
        "record_source", "bill_to_customer_number", month_of("transaction_date").alias("month"), "product_key"
    ).agg(money_sum("amount_net_reporting").alias("amount"), money_sum("quantity_net").alias("quantity"))
    tagged = attribute_lines(cells, master, spread_by="product_key")
    tagged = tagged.where(region_test(F.col("record_source"), F.col("sales_rep"), scope))
    return tagged.groupBy("month", "sub_region", "sales_rep", "product_key").agg(
        money_sum("amount").alias("amount"), money_sum("quantity").alias("quantity")
    )


def actuals_bridge(cells: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Per rep, sub-region and month the change in actuals since the month before, in four effects that add up to it.

    Products sold (net quantity above 0) in both months are comparable. Were all of
    them to grow like their total quantity, that is the volume effect; what their own
    quantities add at old prices is the mix effect, and the rest of their change the
    price effect. All other products make up the range effect.
    """
    # Each month's sums count as "after" in it and as "before" in the next month.
    turns = F.array(F.struct(F.lit(1).alias("now"), F.col("month").alias("plan_month")), F.struct(F.lit(0).alias("now"), F.add_months("month", 1).alias("plan_month")))
    months = cells.select("*", F.inline(turns)).where((F.col("plan_month") > F.lit(scope.cycle.start)) & (F.col("plan_month") <= F.lit(scope.cycle.end)))
    side = lambda now, c: money_sum(F.when(F.col("now") == now, F.col(c)))
    products = months.groupBy(*KEYS, "product_key").agg(
        side(0, "amount").alias("a0"), side(0, "quantity").alias("q0"), side(1, "amount").alias("a1"), side(1, "quantity").alias("q1")
    )
    both = (F.col("q0") > 0) & (F.col("q1") > 0)
    moved = products.withColumns({"both": both, "priced": F.when(both, proportion("a0", "q1", "q0"))})
    shared = lambda c: money_sum(F.when(F.col("both"), F.col(c))).cast(AMOUNT)
    sums = moved.groupBy(*KEYS).agg(
        money_sum("a0").cast(AMOUNT).alias("actual_before"), money_sum("a1").cast(AMOUNT).alias("actual_after"),
        *[shared(c).alias(c) for c in ("a0", "q0", "a1", "q1", "priced")],
    )
    sums = sums.withColumn("grown", F.when(F.col("q0") > 0, proportion("a0", "q1", "q0")).otherwise(0).cast(AMOUNT))
    change = lambda after, before: F.col(after) - F.col(before)
    effects = {
        "actual_before": F.col("actual_before"), "actual_after": F.col("actual_after"), "volume_effect": change("grown", "a0"),
        "mix_effect": change("priced", "grown"), "price_effect": change("a1", "priced"),
        "range_effect": change("actual_after", "a1") - change("actual_before", "a0"),
    }
    return sums.select(*KEYS, *[value.cast(MONEY).alias(name) for name, value in effects.items()])
