"""Checks, reconciliation and audit around the allocation.

These jobs explain the marts: which lines were left out and why, which
customers are counted more than once, how billed amounts become allocated
amounts, and which source rows decided a rep. Like the marts, they aggregate
billing lines per source, customer and month before any join, so hot customer
keys are collapsed map-side and the joins see customers x months rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from quotaline.config import Scope
from quotaline.functions.text import is_blank
from quotaline.functions.values import MONEY, money_sum, month_of
from quotaline.operators.conform import check_contract
from quotaline.operators.ordered import with_previous
from quotaline.operators.scope import billed_scope, cycle_test, region_test
from quotaline.plans.allocation import MASTER_KEYS, attribute, attribute_lines, billed_cells, quota_cells
from quotaline.sources.schemas import CUSTOMER_MASTER, INPUTS
from quotaline.sources.tables import rows_read


def _zero() -> F.Column:
    return F.lit(0).cast(MONEY)


def _times(count: F.Column, amount: F.Column) -> F.Column:
    """``count * amount`` kept at 9 fraction digits (counts below 10^9, amounts below 10^28)."""
    return (count.cast(DecimalType(9, 0)) * amount.cast(DecimalType(28, 9))).cast(MONEY)


# Master checks -----------------------------------------------------------------------------------

CHECKS = ("duplicate_key", "blank_key", "conflicting_rep")


def master_contract_check(master: DataFrame, sources: tuple[str, ...] = ("ERP_A", "ERP_B", "ERP_C")) -> DataFrame:
    """Duplicate keys, blank keys and conflicting reps per source; zero counts included.

    Fails first if the master lacks a contract column or has one of the wrong type.
    """
    check_contract(master, CUSTOMER_MASTER)
    key = "bill_to_customer_number"
    pairs = master.groupBy("record_source", key, "sales_rep", "sub_region").agg(F.count(F.lit(1)).alias("n"))
    per_key = pairs.groupBy("record_source", key).agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_pairs")
    )
    per_key = per_key.withColumn("blank", is_blank(key))
    dup, conflict, blank = F.col("n_rows") > 1, F.col("n_pairs") > 1, F.col("blank")
    stats = per_key.groupBy("record_source").agg(
        F.count_if(dup).alias("duplicate_key_keys"),
        F.sum(F.when(dup, F.col("n_rows")).otherwise(0)).alias("duplicate_key_rows"),
        F.count_if(blank).alias("blank_key_keys"),
        F.sum(F.when(blank, F.col("n_rows")).otherwise(0)).alias("blank_key_rows"),
        F.count_if(conflict).alias("conflicting_rep_keys"),
        F.sum(F.when(conflict, F.col("n_rows")).otherwise(0)).alias("conflicting_rep_rows"),
    )
    spark = master.sparkSession
    grid = spark.createDataFrame(
        [(s, c) for s in sources for c in CHECKS],
        StructType([StructField("record_source", StringType()), StructField("check", StringType())]),
    )
    wide = grid.join(stats, "record_source", "left")
    n_keys = F.coalesce(*[F.when(F.col("check") == c, F.col(f"{c}_keys")) for c in CHECKS])
    n_rows = F.coalesce(*[F.when(F.col("check") == c, F.col(f"{c}_rows")) for c in CHECKS])
    return wide.select(
        "record_source",
        "check",
        F.coalesce(n_keys, F.lit(0)).cast(LongType()).alias("n_keys"),
        F.coalesce(n_rows, F.lit(0)).cast(LongType()).alias("n_rows"),
    )


# Attribution gaps --------------------------------------------------------------------------------


def unattributed_billings(cells: DataFrame) -> DataFrame:
    """Customers whose in-scope lines found no master row, with lines, amount and date span."""
    return (
        cells.where(F.col("sales_rep").isNull())
        .groupBy("record_source", "bill_to_customer_number")
        .agg(
            F.sum("n_lines").cast(LongType()).alias("n_lines"),
            money_sum("amount").alias("amount_reporting"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def master_key_stats(master: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Per master key: rows (k), distinct rep/sub-region pairs and rows the region rule keeps."""
    pairs = master.groupBy(*MASTER_KEYS, "sales_rep", "sub_region").agg(F.count(F.lit(1)).alias("n"))
    kept = region_test(F.col("record_source"), F.col("sales_rep"), scope)
    return pairs.groupBy(*MASTER_KEYS).agg(
        F.sum("n").alias("k"),
        F.count(F.lit(1)).alias("n_reps"),
        F.sum(F.when(kept, F.col("n")).otherwise(0)).alias("k_kept"),
    )


def attribution_fanout(billings: DataFrame, master: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Customers with several master rows and in-scope lines: the amount counted in excess."""
    stats = master_key_stats(master, scope).where(F.col("k") > 1)
    lines = billed_cells(billed_scope(billings, scope)).groupBy(*MASTER_KEYS).agg(
        F.sum("n_lines").alias("n_lines"), money_sum("amount").alias("billed_amount")
    )
    j = stats.join(lines, MASTER_KEYS, "inner")
    return j.select(
        *MASTER_KEYS,
        F.col("k").cast(LongType()).alias("n_master_rows"),
        F.col("n_reps").cast(LongType()).alias("n_reps"),
        F.col("n_lines").cast(LongType()).alias("n_lines"),
        "billed_amount",
        _times(F.col("k") - 1, F.col("billed_amount")).alias("excess_amount"),
    )


def reconcile_actuals(
    billings: DataFrame, quota: DataFrame, master: DataFrame, scope: Scope = Scope()
) -> DataFrame:
    """Billed against allocated per month and source, with every difference explained.

    ``allocated = billed - dropped + excess`` holds on every row: a line the
    allocation keeps k times adds (k - 1) times its amount as excess, and a
    line it keeps zero times (a global line no carve-out rep owns) is dropped.
    """
    cells = billed_cells(billed_scope(billings, scope))
    stats = master_key_stats(master, scope)
    owned = F.col("record_source").isin(*scope.owned_sources)
    j = cells.join(stats, MASTER_KEYS, "left")
    times_kept = F.when(F.col("k").isNull(), F.when(owned, 1).otherwise(0)).otherwise(F.col("k_kept"))
    j = j.withColumn("times_kept", times_kept)
    billed = j.groupBy("plan_month", "record_source").agg(
        F.sum("n_lines").alias("billed_rows"),
        money_sum("amount").alias("billed_amount"),
        money_sum(F.when(F.col("times_kept") == 0, F.col("amount")).otherwise(_zero())).alias("dropped_amount"),
        money_sum(
            F.when(F.col("times_kept") > 1, _times(F.col("times_kept") - 1, F.col("amount"))).otherwise(_zero())
        ).alias("excess_amount"),
    )
    allocated_cells = attribute(cells, master).where(region_test(F.col("record_source"), F.col("sales_rep"), scope))
    allocated = allocated_cells.groupBy("plan_month", "record_source").agg(
        F.sum("n_lines").alias("allocated_rows"),
        money_sum("amount").alias("allocated_amount"),
        money_sum(F.when(F.col("sales_rep").isNull(), F.col("amount")).otherwise(_zero())).alias("unattributed_amount"),
    )
    planned = quota_cells(quota, scope).groupBy("plan_month", "record_source").agg(
        F.count(F.lit(1)).alias("n"), money_sum("quota").alias("amount")
    )
    billed_quota = planned.select(
        "plan_month", "record_source", F.col("n").alias("billed_rows"), F.col("amount").alias("billed_amount"),
        _zero().alias("dropped_amount"), _zero().alias("excess_amount"),
    )
    allocated_quota = planned.select(
        "plan_month", "record_source", F.col("n").alias("allocated_rows"), F.col("amount").alias("allocated_amount"),
        _zero().alias("unattributed_amount"),
    )
    left = billed.unionByName(billed_quota)
    right = allocated.unionByName(allocated_quota)
    both = left.join(right, ["plan_month", "record_source"], "full")
    return both.select(
        "plan_month",
        "record_source",
        F.coalesce("billed_rows", F.lit(0)).cast(LongType()).alias("billed_rows"),
        F.coalesce("billed_amount", _zero()).alias("billed_amount"),
        F.coalesce("allocated_rows", F.lit(0)).cast(LongType()).alias("allocated_rows"),
        F.coalesce("allocated_amount", _zero()).alias("allocated_amount"),
        F.coalesce("unattributed_amount", _zero()).alias("unattributed_amount"),
        F.coalesce("excess_amount", _zero()).alias("excess_amount"),
        F.coalesce("dropped_amount", _zero()).alias("dropped_amount"),
    )


EXCLUSION_REASONS = ("out_of_segment", "out_of_cycle", "out_of_region", "global_not_owned", "included")


def scope_exclusions(billings: DataFrame, master: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Every billing line under the first scope rule that excludes it (or ``included``)."""
    source = F.col("record_source")
    first = (
        F.when(~F.coalesce(F.col("business_unit") == scope.segment, F.lit(False)), "out_of_segment")
        .when(~F.coalesce(cycle_test("transaction_date", scope.cycle), F.lit(False)), "out_of_cycle")
        .when(~F.coalesce(source.isin(*scope.billed_sources), F.lit(False)), "out_of_region")
        .when(source == scope.global_source, "global_candidate")
        .otherwise("included")
    )
    # Pre-aggregate: only global candidates keep their customer number.
    staged = billings.select(
        first.alias("reason0"),
        F.when(first == "global_candidate", F.col("bill_to_customer_number")).alias("number"),
        "amount_net_reporting",
    )
    groups = staged.groupBy("reason0", "number").agg(
        F.count(F.lit(1)).alias("n"), money_sum("amount_net_reporting").alias("amount")
    )
    owners = (
        master.where((F.col("record_source") == scope.global_source) & F.col("sales_rep").isin(*scope.carve_out_reps))
        .select(F.col("bill_to_customer_number").alias("number"))
        .distinct()
        .withColumn("owned", F.lit(True))
    )
    j = groups.join(owners, "number", "left")
    reason = F.when(
        F.col("reason0") == "global_candidate",
        F.when(F.col("owned"), F.lit("included")).otherwise(F.lit("global_not_owned")),
    ).otherwise(F.col("reason0"))
    return j.groupBy(reason.alias("reason")).agg(
        F.sum("n").cast(LongType()).alias("n_lines"), money_sum("amount").alias("amount_reporting")
    )


# Audit -------------------------------------------------------------------------------------------


def audit_trace(billings: DataFrame, master_with_row_ids: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Every actual allocation row with its performance cell, billing line and deciding source rows."""
    tagged = attribute_lines(
        billed_scope(billings, scope), master_with_row_ids, extra=("decided_by_row_id", "contract_row_id")
    )
    tagged = tagged.where(region_test(F.col("record_source"), F.col("sales_rep"), scope))
    return tagged.select(
        month_of("transaction_date").alias("plan_month"),
        "sub_region",
        "sales_rep",
        "billing_line_id",
        "record_source",
        "bill_to_customer_number",
        F.col("amount_net_reporting").alias("amount"),
        "decided_by_row_id",
        "contract_row_id",
    )


def contract_owner_changes(contracts: DataFrame) -> DataFrame:
    """Each change of account owner in a customer's dated contract history, plus its first row.

    The history is ordered per customer by report date and row id. The lag runs
    per customer and month (:func:`with_previous`), so a customer with most of
    the log is spread over many tasks.
    """
    dated = contracts.where(F.col("report_date").isNotNull()).select(
        "customer_id_norm", "report_date", "source_row_id", "account_owner"
    )
    staged = with_previous(
        dated, "customer_id_norm", ["report_date", "source_row_id"], "account_owner",
        previous_col="previous_owner",
    )
    changed = F.col("is_first") | ~F.col("previous_owner").eqNullSafe(F.col("account_owner"))
    return staged.where(changed).select(
        "customer_id_norm", "report_date", "source_row_id", "previous_owner", "account_owner", "is_first"
    )


def source_scan(spark: SparkSession, root: str) -> DataFrame:
    """One row per raw input: rows read and declared columns. Fails if any part file lacks a column or mistypes it."""
    parts = [
        rows_read(spark, name, root).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(schema.fields)).cast("int").alias("n_columns")
        )
        for name, schema in INPUTS.items()
    ]
    return reduce(DataFrame.unionByName, parts)
