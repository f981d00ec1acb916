"""Small monthly billing summaries per rep that can be merged into longer periods.

A summary holds the number of lines and two sketches: one for the distinct customers
and one for the distribution of line amounts. Quarters and the cycle are merged from
stored summaries, so no billing line is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.config import Scope
from quotaline.functions.values import month_of

#: 2^16 registers: a standard error of 0.4% in the number of customers.
CUSTOMER_BITS = 16
#: Size of the amount sketch: ranks are off by less than 0.2% of the lines.
AMOUNT_SIZE = 2048


def monthly_summaries(actuals: DataFrame) -> DataFrame:
    """One row per month and rep over allocation rows of billing lines; a NULL rep is a group."""
    return actuals.groupBy(month_of("event_date").alias("plan_month"), "sales_rep").agg(
        F.count("*").alias("n_lines"),
        F.hll_sketch_agg("bill_to_customer_number", F.lit(CUSTOMER_BITS)).alias("customers"),
        F.count("total_amount_reporting").alias("n_amounts"),
        F.kll_sketch_agg_double(F.col("total_amount_reporting").cast("double"), F.lit(AMOUNT_SIZE)).alias("amounts"),
    )


def period_summaries(monthly: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Lines, approximate distinct customers and median amount per quarter and for the whole cycle, from monthly summaries."""
    periods = F.array(
        F.struct(F.lit("quarter").alias("period"), F.trunc("plan_month", "quarter").alias("period_start")),
        F.struct(F.lit("cycle").alias("period"), F.lit(scope.cycle.start).alias("period_start")),
    )
    merged = monthly.select("*", F.inline(periods)).groupBy("period", "period_start", "sales_rep").agg(
        F.sum("n_lines").alias("n_lines"), F.hll_union_agg("customers").alias("customers"), F.sum("n_amounts").alias("n_amounts"),
        # A month without any amount has an empty sketch, which adds nothing.
        F.kll_merge_agg_double("amounts").alias("amounts"),
    )
    median = F.when(F.col("n_amounts") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)))
    return merged.select(
        "period", "period_start", "sales_rep", "n_lines", F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0)).alias("approx_customers"),
        median.alias("median_amount"),
    )
