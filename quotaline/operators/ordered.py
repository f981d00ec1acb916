"""The previous row of the same key in time order, safe when one key holds most rows.

``lag`` over a window per key sends every row of a key to one task. Here the
window is per key and calendar month, so a busy key is spread over its months.
Only the last value of each month then takes part in joining the months up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    previous_col: str = "previous",
    first_col: str = "is_first",
) -> DataFrame:
    """``df`` plus the ``value`` of the previous row of the same ``key`` and whether the row is its key's first.

    Equivalent to ``lag(value)`` and ``row_number() = 1`` over
    ``Window.partitionBy(key).orderBy(*order)``, with ``order`` ascending and
    NULLs first, and NULL keys forming one group. The first column of ``order``
    is a date. Rows tying on the whole order are ordered by ``value`` so reruns
    give the same answer.
    """
    ascending = [F.col(c).asc_nulls_first() for c in (*order, value)]
    staged = df.withColumn("_month", F.trunc(order[0], "month"))
    within = Window.partitionBy(key, "_month").orderBy(*ascending)
    staged_rows = staged.withColumns({"_before": F.lag(value).over(within), "_starts": F.row_number().over(within) == 1})
    last = F.max_by(F.struct(F.col(value).alias("value")), F.struct(*order, value)).alias("_last")
    months = staged.groupBy(F.col(key).alias("_key"), F.col("_month").alias("_span")).agg(last)
    earlier = Window.partitionBy("_key").orderBy(F.col("_span").asc_nulls_first())
    months = months.select("_key", "_span", F.lag("_last").over(earlier).alias("_carry"))
    same = staged_rows[key].eqNullSafe(months["_key"]) & staged_rows["_month"].eqNullSafe(months["_span"])
    joined = staged_rows.join(months, same, "left")
    return joined.select(
        *[staged_rows[c] for c in df.columns],
        F.when(F.col("_starts"), F.col("_carry.value")).otherwise(F.col("_before")).alias(previous_col),
        (F.col("_starts") & F.col("_carry").isNull()).alias(first_col),
    )
