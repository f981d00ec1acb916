"""Scope filters: which rows of a table a model works on.

All are plain predicates on stored columns, so Catalyst pushes the ones on raw
columns (segment, dates, sources) into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaline.config import Cycle, Scope
from quotaline.functions.text import is_present


def in_segment(df: DataFrame, segment: str, col: str = "business_unit") -> DataFrame:
    """Rows whose business unit equals ``segment`` exactly (no trim, no case folding)."""
    return df.where(F.col(col) == segment)


def drop_blank(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is neither NULL nor blank after cleaning."""
    return df.where(is_present(key))


def since(df: DataFrame, date_col: str, floor: dt.date) -> DataFrame:
    """Rows dated on or after ``floor``; NULL dates drop."""
    return df.where(F.col(date_col) >= F.lit(floor))


def cycle_test(date_col: str | Column, cycle: Cycle) -> Column:
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return col.between(F.lit(cycle.start), F.lit(cycle.end))


def in_cycle(df: DataFrame, date_col: str, cycle: Cycle) -> DataFrame:
    """Rows dated inside the cycle, both ends included; NULL dates drop."""
    return df.where(cycle_test(date_col, cycle))


def region_test(source: Column, rep: Column, scope: Scope) -> Column:
    """Owned-source rows, plus global rows owned by a carve-out rep. NULL never passes."""
    owned = source.isin(*scope.owned_sources)
    carved = (source == scope.global_source) & rep.isin(*scope.carve_out_reps)
    return F.coalesce(owned | carved, F.lit(False))


def in_region(df: DataFrame, scope: Scope, source: str = "record_source", rep: str = "sales_rep") -> DataFrame:
    return df.where(region_test(F.col(source), F.col(rep), scope))


def billed_scope(billings: DataFrame, scope: Scope, date_col: str = "transaction_date") -> DataFrame:
    """Billing lines the allocation can use: in segment, in cycle, from a billed source.

    The source test is the part of the region rule that needs no master row; it
    is applied before the attribution join so the join never sees lines of
    foreign ERPs.
    """
    return billings.where(
        (F.col("business_unit") == scope.segment)
        & cycle_test(date_col, scope.cycle)
        & F.col("record_source").isin(*scope.billed_sources)
    )
