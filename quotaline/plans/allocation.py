"""The allocation fact: billing lines tagged with their rep, stacked with quota rows.

Two shapes of the same fact are built here:

* :func:`rep_allocation` is the line-level fact a dashboard drills into. It has
  to join every in-scope line to the master.
* :func:`attributed_cells` is what every monthly mart needs from it. Lines are
  pre-aggregated per source, customer and month *before* the attribution join,
  so the join and everything after it see customers x months rows instead of
  billing lines. Partial aggregation also collapses hot customer keys on the
  map side, so a consumer account that carries a third of all lines becomes a
  handful of rows before any shuffle.

Both follow the same rules: exact untrimmed keys, fan-out when the master
holds several rows for a customer, a NULL rep for lines without a master row,
and the region rule applied after the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaline.config import Scope
from quotaline.functions.values import MONEY, money_sum, month_of
from quotaline.operators.conform import typed_nulls
from quotaline.operators.scope import billed_scope, cycle_test, region_test
from quotaline.operators.spread import HOT_KEY_SHARE, ROWS_PER_BUCKET, spread_join
from quotaline.sources.schemas import ALLOCATION

MASTER_KEYS = ["record_source", "bill_to_customer_number"]


def attribute(lines: DataFrame, master: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Left join of lines to the master on source and customer number, exact and untrimmed.

    Only rep and sub-region (plus ``extra`` columns) come from the master. NULL
    keys never match; a line matching k master rows gives k rows.
    """
    lookup = master.select(*MASTER_KEYS, "sales_rep", "sub_region", *extra)
    return lines.join(lookup, MASTER_KEYS, "left")


def attribute_lines(
    lines: DataFrame,
    master: DataFrame,
    extra: tuple[str, ...] = (),
    hot_share: float | None = HOT_KEY_SHARE,
    lines_per_bucket: int = ROWS_PER_BUCKET,
    spread_by: str = "billing_line_id",
    count_matches: bool = False,
) -> DataFrame:
    """:func:`attribute` for line-level data, balanced when one customer carries most lines.

    Without a ``hot_share`` no key is looked for and the join is the plain one.
    ``count_matches`` also balances what a customer's repeated master rows add; for a stored ``master``.
    """
    if not hot_share:
        return attribute(lines, master, extra)
    lookup = master.select(*MASTER_KEYS, "sales_rep", "sub_region", *extra)
    return spread_join(lines, lookup, MASTER_KEYS, spread_by, hot_share, lines_per_bucket, count_matches)


def actual_rows(
    billings: DataFrame, master: DataFrame, scope: Scope = Scope(), count_matches: bool = False
) -> DataFrame:
    """Allocation rows of in-scope billing lines, in the allocation layout."""
    tagged = attribute_lines(billed_scope(billings, scope), master, count_matches=count_matches)
    tagged = tagged.where(region_test(F.col("record_source"), F.col("sales_rep"), scope))
    return tagged.select(
        *typed_nulls(
            ALLOCATION,
            {
                "record_source": F.col("record_source"),
                "event_date": F.col("transaction_date"),
                "transaction_type": F.col("transaction_type"),
                "invoice_number": F.col("invoice_number"),
                "product_key": F.col("product_key"),
                "product_title": F.col("product_title"),
                "bill_to_customer_number": F.col("bill_to_customer_number"),
                "bill_to_customer_name": F.col("bill_to_customer_name"),
                "bill_to_location_country": F.col("bill_to_location_country"),
                "bill_to_location_state": F.col("bill_to_location_state"),
                "bill_to_location_city": F.col("bill_to_location_city"),
                "functional_currency": F.col("functional_currency"),
                "total_quantity": F.col("quantity_net"),
                "total_amount_local": F.col("amount_net_local"),
                "total_amount_reporting": F.col("amount_net_reporting"),
                "business_unit": F.col("business_unit"),
                "pl_region_l1": F.lit(scope.region_label),
                "sub_region": F.col("sub_region"),
                "sales_rep": F.col("sales_rep"),
            },
        )
    )


def quota_allocation_rows(quota: DataFrame, scope: Scope = Scope(), cycle_only: bool = True) -> DataFrame:
    """Typed quota rows padded to the allocation layout with typed NULLs."""
    if cycle_only:
        quota = quota.where(cycle_test("plan_month", scope.cycle))
    return quota.select(
        *typed_nulls(
            ALLOCATION,
            {
                "record_source": F.lit(scope.quota_source),
                "event_date": F.col("plan_month"),
                "transaction_type": F.lit(scope.quota_source),
                "functional_currency": F.lit(scope.quota_currency),
                "business_unit": F.lit(scope.segment),
                "pl_region_l1": F.lit(scope.region_label),
                "sub_region": F.col("sub_region"),
                "sales_rep": F.col("sales_rep"),
                "quota_amount_reporting": F.col("quota_amount_reporting"),
            },
        )
    )


def rep_allocation(
    billings: DataFrame, master: DataFrame, quota: DataFrame, scope: Scope = Scope(), count_matches: bool = False
) -> DataFrame:
    """In-scope billing lines with rep and sub-region, stacked with the in-cycle quota rows.

    ``count_matches`` is that of :func:`attribute_lines`.
    """
    return actual_rows(billings, master, scope, count_matches).unionByName(quota_allocation_rows(quota, scope))


# Pre-aggregated form -----------------------------------------------------------------------------

CELL_KEYS = ["record_source", "bill_to_customer_number", "plan_month"]


def billed_cells(lines: DataFrame) -> DataFrame:
    """Billing lines summed per source, customer number and month (NULL amounts as 0)."""
    return lines.groupBy(
        "record_source", "bill_to_customer_number", month_of("transaction_date").alias("plan_month")
    ).agg(
        F.count(F.lit(1)).alias("n_lines"),
        money_sum("amount_net_reporting").alias("amount"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )


def attributed_cells(billings: DataFrame, master: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """The actual rows of the allocation, summed per source, customer, month, rep and sub-region.

    Fan-out is kept: a customer with k master rows gives k cells, each carrying
    the full sums, exactly as k copies of each line would.
    """
    cells = billed_cells(billed_scope(billings, scope))
    tagged = attribute(cells, master)
    return tagged.where(region_test(F.col("record_source"), F.col("sales_rep"), scope))


def quota_cells(quota: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """In-cycle quota rows under the cell layout (source QUOTA, month start)."""
    return quota.where(cycle_test("plan_month", scope.cycle)).select(
        F.lit(scope.quota_source).alias("record_source"),
        month_of("plan_month").alias("plan_month"),
        "sub_region",
        "sales_rep",
        F.col("quota_amount_reporting").alias("quota"),
    )


def measures_from_cells(cells: DataFrame, quota: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Actual and quota measures per source, month, sub-region and rep, ready to group.

    Columns: record_source, plan_month, pl_region_l1, sub_region, sales_rep,
    actual, quota, n_lines.
    """
    zero = F.lit(0).cast(MONEY)
    actual = cells.select(
        "record_source", "plan_month", F.lit(scope.region_label).alias("pl_region_l1"),
        "sub_region", "sales_rep", F.col("amount").alias("actual"), zero.alias("quota"), "n_lines",
    )
    planned = quota_cells(quota, scope).select(
        "record_source", "plan_month", F.lit(scope.region_label).alias("pl_region_l1"),
        "sub_region", "sales_rep", zero.alias("actual"),
        F.coalesce(F.col("quota"), zero).alias("quota"), F.lit(1).cast("long").alias("n_lines"),
    )
    return actual.unionByName(planned)


def measures_from_allocation(allocation: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """The same measures from a line-level allocation fact (one row per allocation row)."""
    zero = F.lit(0).cast(MONEY)
    is_quota: Column = F.coalesce(F.col("record_source") == scope.quota_source, F.lit(False))
    return allocation.select(
        "record_source",
        month_of("event_date").alias("plan_month"),
        "pl_region_l1",
        "sub_region",
        "sales_rep",
        F.when(is_quota, zero).otherwise(F.coalesce("total_amount_reporting", zero)).cast(MONEY).alias("actual"),
        F.when(is_quota, F.coalesce("quota_amount_reporting", zero)).otherwise(zero).cast(MONEY).alias("quota"),
        F.lit(1).cast("long").alias("n_lines"),
    )
