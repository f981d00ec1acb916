"""Incremental load of the weekly contract log.

Each weekly delta lands as a file in a landing folder. A Structured Streaming
query with ``trigger(availableNow=True)`` appends every new file to the
history table exactly once: the file source records processed files in the
checkpoint and the file sink commits each batch atomically, so a restart after
a stop neither loses nor repeats rows, a file seen before is skipped and a run
with no new file adds nothing. Nothing is updated in place; corrections arrive
as new rows and the latest-contract lookup picks them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotaline.sources.schemas import INPUTS

CONTRACT_SCHEMA = INPUTS["erp_b_rep_contracts"]


def contract_stream(spark: SparkSession, landing: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Delta files under ``landing`` (one folder level deep) as a stream of contract rows."""
    reader = spark.readStream.schema(CONTRACT_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(f"{landing.rstrip('/')}/*")


def load_contracts(spark: SparkSession, landing: str, history: str, checkpoint: str, fmt: str = "parquet") -> None:
    """Append every delta not yet loaded to ``history`` and return when all are processed."""
    query = (
        contract_stream(spark, landing, fmt)
        .writeStream.format("parquet")
        .option("path", history)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """The loaded history: only files of committed batches are read."""
    return spark.read.schema(CONTRACT_SCHEMA).parquet(history)
