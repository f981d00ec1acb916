"""Running totals per key that stay balanced when one key holds most rows.

A window per key sends all rows of a key to one task. Here the rows are first laid out
in sorted blocks of about equal size, which cut through large keys. Totals run inside
each block, and one row per key and block carries them on to the next block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaline.sources.publish import kept

BLOCK = "_block"


def in_blocks(rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "blocks") -> DataFrame:
    """``rows`` stored in sorted blocks, numbered in ``_block``, for :func:`with_earlier`. ``order`` leaves no ties."""
    return kept(rows.repartitionByRange(*keys, *order).withColumn(BLOCK, F.spark_partition_id()), name)


def with_earlier(
    blocks: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: dict[str, str] | None = None,
    lows: dict[str, str] | None = None,
    latest: dict[str, str] | None = None,
) -> DataFrame:
    """``blocks`` plus what the earlier rows of the same key hold, by ascending ``order``.

    Each argument maps a new column to the one it is made of: ``sums`` adds up (0 without
    earlier rows), ``lows`` keeps the smallest value and ``latest`` the last that is not
    NULL (both NULL without one). Keys are not NULL. Sums keep the type of their column.
    """
    within = Window.partitionBy(BLOCK, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    inside, totals, carried, joined = {}, [], [], {}

    def add(name: str, total: Column, fold, source: str, both) -> None:
        inside[f"_in_{name}"] = fold(F.col(source)).over(within)
        totals.append(total.alias(f"_all_{name}"))
        carried.append(fold(F.col(f"_all_{name}")).over(earlier).alias(f"_from_{name}"))
        joined[name] = both(F.col(f"_from_{name}"), F.col(f"_in_{name}"))

    for name, source in (sums or {}).items():
        kind = blocks.schema[source].dataType
        whole = lambda c, kind=kind: F.coalesce(c.cast(kind), F.lit(0).cast(kind))
        add(name, F.sum(source).cast(kind), F.sum, source, lambda a, b, whole=whole, kind=kind: (whole(a) + whole(b)).cast(kind))
    for name, source in (lows or {}).items():
        add(name, F.min(source), F.min, source, F.least)
    for name, source in (latest or {}).items():
        last = F.max_by(source, F.when(F.col(source).isNotNull(), F.struct(*order)))
        add(name, last, lambda c: F.last(c, ignorenulls=True), source, lambda a, b: F.coalesce(b, a))
    carry = blocks.groupBy(BLOCK, *keys).agg(*totals).select(BLOCK, *keys, *carried)
    return blocks.withColumns(inside).join(carry, [BLOCK, *keys]).select(*[F.col(c) for c in blocks.columns], *[c.alias(n) for n, c in joined.items()])
