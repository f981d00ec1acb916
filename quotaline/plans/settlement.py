"""Settling credits against the earlier sales that they offset.

A customer's sales lie one after the other on a line, each as long as its amount,
and credits use the line up from the start: the oldest sales first. A credit can
not take what is sold after its date. So after each credit, the amount used is the
sum of all credits, less the most by which credits ever exceeded the sales before them.
A credit offsets the sales whose stretch of the line it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.functions.values import AMOUNT, MONEY
from quotaline.operators.running import in_blocks, with_earlier
from quotaline.sources.publish import kept

CUSTOMER = ["record_source", "bill_to_customer_number"]


def credit_settlements(billings: DataFrame) -> DataFrame:
    """One row per credit and sale it takes from: ``credit_line_id``, ``sale_line_id``, ``settled_amount``.

    Lines with a negative reporting amount are credits, with a positive one sales;
    repeated deliveries of a line count once. Each customer's credits are settled by
    date and line id from the oldest sales, in the same order, dated on or before the
    credit. A rest that no sale covers has a row with a NULL sale; later sales do not
    cover it. Lines without source, customer or date match nothing. Amounts of one
    customer, and of all such lines, add up to less than 10^19.
    """
    columns = [*CUSTOMER, "transaction_date", F.col("amount_net_reporting").cast(AMOUNT).alias("amount")]
    lines = billings.where("amount_net_reporting <> 0").groupBy("billing_line_id").agg(F.min(F.struct(*columns)).alias("line"))
    lines = lines.select("billing_line_id", "line.*")
    placed = F.col("record_source").isNotNull() & F.col("bill_to_customer_number").isNotNull() & F.col("transaction_date").isNotNull()
    zero = F.lit(0).cast(AMOUNT)
    money = lambda value: value.cast(AMOUNT)
    is_credit = F.col("amount") < 0

    # Credits that match nothing are settled along with the others, as those of a customer without sales.
    customer = ["placed", *CUSTOMER]
    named = {"placed": placed, "is_credit": is_credit} | {c: F.when(placed, F.col(c)).otherwise("") for c in CUSTOMER}
    # Sales of a day come before its credits.
    order = ["transaction_date", "is_credit", "billing_line_id"]
    events = lines.where(placed | is_credit).select(
        *[named[c].alias(c) if c in named else c for c in (*customer, *order)],
        F.when(is_credit, zero).otherwise(F.col("amount")).alias("sale"),
        F.when(is_credit, money(-F.col("amount"))).otherwise(zero).alias("credit"),
    )
    sums = with_earlier(in_blocks(events, customer, order, "events"), customer, order, sums={"sold": "sale", "credited": "credit"})
    left = F.when(F.col("is_credit"), money(F.col("sold") - F.col("credited") - F.col("credit")))
    lows = with_earlier(sums.withColumn("left", left), customer, order, lows={"lowest": "left"})
    used = lambda credits, *lowest: money(credits + F.least(zero, *lowest))
    start = F.when(F.col("is_credit"), used(F.col("credited"), F.col("lowest"))).otherwise(F.col("sold"))
    end = F.when(F.col("is_credit"), used(F.col("credited") + F.col("credit"), F.col("lowest"), F.col("left")))
    end = end.otherwise(money(F.col("sold") + F.col("sale")))
    spans = lows.select(*CUSTOMER, "is_credit", "billing_line_id", "credit", start.alias("start"), end.alias("end"))
    spans = kept(spans, "spans")

    # Between two starts on the line exactly one sale and one credit reach on.
    line = F.struct("billing_line_id", "end")
    starts = spans.where("end > start").select(
        *CUSTOMER, "start", "is_credit", "billing_line_id", F.when(F.col("is_credit"), line).alias("credit"), F.when(~F.col("is_credit"), line).alias("sale")
    )
    order = ["start", "is_credit", "billing_line_id"]
    both = with_earlier(in_blocks(starts, CUSTOMER, order, "starts"), CUSTOMER, order, latest={"last_credit": "credit", "last_sale": "sale"})
    both = both.select("start", F.coalesce("credit", "last_credit").alias("credit"), F.coalesce("sale", "last_sale").alias("sale"))
    settled = both.select(
        F.col("credit.billing_line_id").alias("credit_line_id"), F.col("sale.billing_line_id").alias("sale_line_id"),
        (F.least("credit.end", "sale.end") - F.col("start")).cast(MONEY).alias("settled_amount"),
    ).where("credit_line_id is not null and sale_line_id is not null and settled_amount > 0")

    open_rest = spans.where("is_credit").select("billing_line_id", (F.col("credit") - (F.col("end") - F.col("start"))).cast(MONEY).alias("rest"))
    return settled.unionByName(
        open_rest.where("rest > 0").select(F.col("billing_line_id").alias("credit_line_id"), F.lit(None).cast("long").alias("sale_line_id"), F.col("rest").alias("settled_amount"))
    )
