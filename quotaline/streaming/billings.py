"""The performance mart kept current while billing lines arrive as a stream.

Billing files landing in a folder are read by Structured Streaming, and each
micro-batch is handled in ``foreachBatch`` as an ordinary batch query, with
adaptive execution. Its lines are summed per source, customer and month before
the attribution join, as in the batch marts, so a customer carrying most of a
batch becomes a handful of rows before any shuffle. The sums are then attributed
to the batch-built master and summed per month, sub-region and rep. The master is
dealt out by customer once and stays on the executors, so a batch moves only its sums.

The running totals are a published table with one row per cell, so they are
bounded by months x reps however many lines arrive. Each batch publishes a new
version of the totals (the previous version plus the batch) and then the mart. A
line dated in an earlier month updates that month whenever it arrives; nothing
is dropped as late.

Each line is counted once. The totals are stored with the stream's checkpoint
and named after the batch, so both always tell the same story: after a restart,
a replayed batch whose totals exist reuses them instead of adding the lines
again, and a new checkpoint reads every file again and starts from zero. Until
it has caught up, the mart shows only the files read so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaline.config import Scope
from quotaline.functions.values import MONEY, money_sum
from quotaline.plans import marts as M
from quotaline.plans.allocation import MASTER_KEYS, attributed_cells, quota_cells
from quotaline.sources import publish as P
from quotaline.sources.schemas import INPUTS, PERFORMANCE

LIVE_MART = "rep_performance_live"
ACTUALS = "actuals"


def billing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Billing files under ``landing`` (one folder level deep) as a stream of lines."""
    reader = spark.readStream.schema(INPUTS["stn_billings"]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(f"{landing.rstrip('/')}/*")


def batch_actuals(lines: DataFrame, master: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Actual sums per month, sub-region and rep of one batch of billing lines."""
    cells = attributed_cells(lines, master, scope)
    return cells.groupBy("plan_month", "sub_region", "sales_rep").agg(money_sum("amount").alias("actual"))


def held_by_customer(master: DataFrame) -> DataFrame:
    """What attribution needs of ``master``, partitioned by customer and persisted for all batches.

    With a merge hint, a batch's join neither shuffles the master again nor sends it through the driver.
    """
    partitions = int(master.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lookup = master.select(*MASTER_KEYS, "sales_rep", "sub_region").dropna(subset=MASTER_KEYS)
    return lookup.repartition(partitions, *MASTER_KEYS).persist()


def add_actuals(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Running totals: ``previous`` totals plus a batch, one row per month, sub-region and rep."""
    return previous.unionByName(batch).groupBy("plan_month", "sub_region", "sales_rep").agg(
        money_sum("actual").alias("actual")
    )


def mart_from_actuals(actuals: DataFrame, quota: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """The mart from per-cell actual totals and the typed quota."""
    zero = F.lit(0).cast(MONEY)
    actual_rows = actuals.select(
        F.lit("ACTUAL").alias("record_source"), "plan_month", "sub_region", "sales_rep", "actual", zero.alias("quota")
    )
    planned = quota_cells(quota, scope).select(
        "record_source", "plan_month", "sub_region", "sales_rep", zero.alias("actual"),
        F.coalesce(F.col("quota"), zero).alias("quota"),
    )
    return M.rep_performance(actual_rows.unionByName(planned))


def run_billing_stream(
    spark: SparkSession,
    landing: str,
    master: DataFrame,
    quota: DataFrame,
    base: str,
    checkpoint: str,
    scope: Scope = Scope(),
    name: str = LIVE_MART,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every billing file not yet seen, publishing totals and mart after each batch.

    ``master`` and ``quota`` are static, batch-built DataFrames (ideally read
    from their published layers). Returns the newest published mart.
    """
    state = f"{checkpoint.rstrip('/')}/totals"
    if P.published_or_none(spark, state, ACTUALS, _after_batch(-1)) is None:
        P.write_version(_no_actuals(spark), state, ACTUALS, _after_batch(-1))
    if P.published_or_none(spark, base, name) is None:
        P.write_version(mart_from_actuals(_no_actuals(spark), quota, scope), base, name)

    held = held_by_customer(master)

    def publish_batch(lines: DataFrame, batch: int) -> None:
        totals = P.published_or_none(spark, state, ACTUALS, _after_batch(batch))
        if totals is None:
            previous = P.read_published(spark, state, ACTUALS, _after_batch(batch - 1))
            totals = add_actuals(previous, batch_actuals(lines, held.hint("merge"), scope))
            totals = P.publish(totals, state, ACTUALS, version=_after_batch(batch))
        P.write_version(mart_from_actuals(totals, quota, scope), base, name)

    try:
        query = (
            billing_stream(spark, landing, max_files_per_trigger)
            .writeStream.option("checkpointLocation", f"{checkpoint.rstrip('/')}/query")
            .foreachBatch(publish_batch)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        held.unpersist()
    return P.read_published(spark, base, name).select(*PERFORMANCE.fieldNames())


def _after_batch(batch: int) -> str:
    """Version key of the totals once ``batch`` is added; -1 stands for the start."""
    return f"batches={batch + 1:012d}"


def _no_actuals(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "plan_month date, sub_region string, sales_rep string, actual decimal(38,9)")
