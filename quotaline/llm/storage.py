"""The order of rows in stored intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_place(table: DataFrame, name: str) -> DataFrame:
    """``table``, as read from Parquet files, plus each row's place from 0 on in the order it was written."""
    rows = table.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    sizes = rows.groupBy("_file").agg((F.max("_row") + 1).alias("_rows"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first"))
    return rows.join(F.broadcast(firsts), "_file").select(*table.columns, (F.col("_first") + F.col("_row")).alias(name))
