"""Top-1 per key: the current-state pick used for invoices and contracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: str,
    tie_break: Sequence[str] = (),
    rank_col: str = "_row_version",
) -> DataFrame:
    """Keep one row per ``keys``: the latest ``order_by`` (NULLs last), ties to the
    highest ``tie_break`` columns. NULL keys form their own group.

    Filtering directly on ``row_number() = 1`` lets Spark plan a partial
    ``WindowGroupLimit`` before the shuffle, so a hot key sends at most one row
    per map task across the network instead of all of its rows.
    """
    order = [F.col(order_by).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in tie_break]]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)


def any_per_key(df: DataFrame, key: str, rank_col: str = "_row_version") -> DataFrame:
    """Keep one deterministic row per ``key`` (the smallest by all columns, NULLs first).

    Used where the model says "any one record": a fixed choice keeps reruns and
    engines identical, and the partial group limit keeps duplicated keys cheap.
    """
    others = [c for c in df.columns if c != key]
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in others])
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)
