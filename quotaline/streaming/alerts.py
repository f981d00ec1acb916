"""Alerts on changes of account owners as weekly contract loads land.

The stream keeps one row per customer and load: the owner on the load's last row. A
batch is merged into it, which has the same result however a load is split, ordered
or repeated, so neither a restart nor a second delivery adds or loses an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaline.operators.ordered import with_previous
from quotaline.sources import publish as P
from quotaline.streaming.contracts import contract_stream

ALERTS = "ownership_alerts"
LOADS = "contract_loads"
CUSTOMER = "customer_id_norm"


def owners_by_load(contracts: DataFrame) -> DataFrame:
    """The owner that each dated load gives a customer: that of its row with the highest ``source_row_id``."""
    last = F.max(F.struct("source_row_id", "account_owner")).alias("last")
    return contracts.where("report_date is not null").groupBy(CUSTOMER, "report_date").agg(last).select(CUSTOMER, "report_date", "last.*")


def ownership_alerts(loads: DataFrame) -> DataFrame:
    """Each load and customer whose owner differs from the one before, and since when that one held the account."""
    compared = with_previous(loads, CUSTOMER, ["report_date"], "account_owner", "previous_owner", "is_first")
    changes = compared.where(F.col("is_first") | ~F.col("previous_owner").eqNullSafe(F.col("account_owner")))
    since = with_previous(changes.withColumn("since", F.col("report_date")), CUSTOMER, ["report_date"], "since", "held_since", "_first")
    return since.where("not is_first").select(CUSTOMER, "report_date", "previous_owner", "account_owner", "held_since")


def run_ownership_alerts(spark: SparkSession, landing: str, base: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every contract file not yet seen under ``landing`` and return all alerts so far.

    Alerts are published under ``base`` after each batch. What the stream keeps is
    stored with its ``checkpoint``.
    """
    state = f"{checkpoint.rstrip('/')}/state"

    def add_batch(batch: DataFrame, _: int) -> None:
        before = P.published_or_none(spark, state, LOADS)
        loads = owners_by_load(batch if before is None else before.unionByName(batch.select(*before.columns)))
        P.write_version(ownership_alerts(P.publish(loads, state, LOADS)), base, ALERTS)

    if P.published_or_none(spark, base, ALERTS) is None:
        none = spark.createDataFrame([], contract_stream(spark, landing).schema)
        P.write_version(ownership_alerts(owners_by_load(none)), base, ALERTS)
    stream = contract_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    query = stream.writeStream.option("checkpointLocation", f"{checkpoint.rstrip('/')}/query").foreachBatch(add_batch).trigger(availableNow=True).start()
    query.awaitTermination()
    return P.read_published(spark, base, ALERTS)
