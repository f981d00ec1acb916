"""Pricing a territory change: actuals per rep under two states of the contract log.

ERP_B reps come from each customer's latest contract, so a weekly contract
load can move a customer's whole history to another rep. Before such a load
is published, finance wants to see what it does to every rep's actuals. This
plan builds the master twice, once from the contract log as of each cut-off
date, and attributes the same pre-aggregated billing cells to both.

Only the ERP_B part of the master depends on the contract log; the ERP_A and
ERP_C parts and the billing cells are built once. Both attributions are
stacked and summed in one aggregate, so the comparison costs one extra join
of customers x months rows, not a second pass over the billing lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.config import Plan
from quotaline.functions.values import MONEY, money_sum
from quotaline.operators.scope import billed_scope, region_test
from quotaline.plans import masters
from quotaline.plans.allocation import attribute, billed_cells
from quotaline.sources.tables import Inputs

KEYS = ["sub_region", "sales_rep"]


def contracts_as_of(contracts: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """The contract log as it stood on ``cutoff``: rows reported on or before it.

    Rows without a report date cannot be placed in time and are kept in every
    state; ``None`` keeps the whole log.
    """
    if cutoff is None:
        return contracts
    return contracts.where(F.col("report_date").isNull() | (F.col("report_date") <= F.lit(cutoff)))


def _master(inputs: Inputs, plan: Plan, contracts: DataFrame, a: DataFrame, c: DataFrame) -> DataFrame:
    b = masters.customer_master_b(
        inputs.erp_b_invoices, inputs.erp_b_customers, contracts, inputs.erp_b_profit_centers, plan.erp_b
    )
    return masters.customer_master(a, b, c)


def territory_change_impact(
    inputs: Inputs, before: dt.date | None, after: dt.date | None = None, plan: Plan = Plan()
) -> DataFrame:
    """In-cycle actuals per sub-region and rep with the contract log as of ``before`` and as of ``after``.

    Columns: sub_region, sales_rep, actual_amount_before, actual_amount_after,
    actual_change (after minus before). A rep present in only one state has 0
    in the other. The rules are those of the allocation: exact keys, fan-out,
    NULL rep for lines without a master row, region rule after the join.
    """
    scope = plan.scope
    a = masters.customer_master_a(inputs.erp_a_invoices, inputs.erp_a_customers, plan.erp_a)
    c = masters.customer_master_c(inputs.erp_c_customer_master, plan.erp_c)
    log = inputs.erp_b_rep_contracts
    cells = billed_cells(billed_scope(inputs.stn_billings, scope))
    zero = F.lit(0).cast(MONEY)

    def side(cutoff: dt.date | None, is_after: bool) -> DataFrame:
        tagged = attribute(cells, _master(inputs, plan, contracts_as_of(log, cutoff), a, c))
        tagged = tagged.where(region_test(F.col("record_source"), F.col("sales_rep"), scope))
        amount = F.col("amount")
        return tagged.select(
            *KEYS,
            (zero if is_after else amount).alias("before"),
            (amount if is_after else zero).alias("after"),
        )

    sums = side(before, False).unionByName(side(after, True)).groupBy(*KEYS).agg(
        money_sum("before").alias("actual_amount_before"),
        money_sum("after").alias("actual_amount_after"),
    )
    # Both sums stay below 10^28, so the difference is exact in decimal(37, 9) operands.
    change = (
        F.col("actual_amount_after").cast("decimal(37,9)") - F.col("actual_amount_before").cast("decimal(37,9)")
    ).cast(MONEY)
    return sums.select(*KEYS, "actual_amount_before", "actual_amount_after", change.alias("actual_change"))


def latest_load_dates(contracts: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """The last two report dates of the contract log: (previous load, latest load).

    Rows dated ahead of their load are not loads; leave them out of ``contracts``
    with :func:`contracts_as_of`. Two single-value aggregates over one column.
    """
    dated = contracts.select("report_date").where(F.col("report_date").isNotNull())
    latest = dated.agg(F.max("report_date")).first()[0]
    if latest is None:
        return None, None
    previous = dated.where(F.col("report_date") < F.lit(latest)).agg(F.max("report_date")).first()[0]
    return previous or latest, latest


def customer_rep_moves(
    inputs: Inputs, before: dt.date | None, after: dt.date | None = None, plan: Plan = Plan()
) -> DataFrame:
    """ERP_B customers whose rep or sub-region differs between the two states of the contract log.

    The detail behind :func:`territory_change_impact`: one row per ERP_B master
    key that moves, with its rep and sub-region in each state and the in-cycle
    billed lines and amount that move with it (0 when it has none). Both
    masters hold one row per key and the same keys, since the keys come from
    invoices, so they are joined on the key (NULL a key of its own).
    """
    key = "bill_to_customer_number"
    log = inputs.erp_b_rep_contracts

    def master_b(cutoff: dt.date | None, suffix: str) -> DataFrame:
        b = masters.customer_master_b(
            inputs.erp_b_invoices, inputs.erp_b_customers, contracts_as_of(log, cutoff),
            inputs.erp_b_profit_centers, plan.erp_b,
        )
        return b.select(
            F.col(key).alias(f"key_{suffix}"),
            F.col("sales_rep").alias(f"rep_{suffix}"),
            F.col("sub_region").alias(f"sub_region_{suffix}"),
        )

    # Both sides come from the same invoices, so their keys get distinct names before the join.
    same = F.col("rep_before").eqNullSafe(F.col("rep_after")) & F.col("sub_region_before").eqNullSafe(
        F.col("sub_region_after")
    )
    moved = (
        master_b(before, "before")
        .join(master_b(after, "after"), F.col("key_before").eqNullSafe(F.col("key_after")))
        .where(~same)
        .select(F.col("key_before").alias(key), "rep_before", "sub_region_before", "rep_after", "sub_region_after")
    )
    cells = billed_cells(billed_scope(inputs.stn_billings, plan.scope)).where(F.col("record_source") == "ERP_B")
    billed = cells.groupBy(key).agg(F.sum("n_lines").cast("long").alias("n_lines"), money_sum("amount").alias("billed_amount"))
    return moved.join(billed, key, "left").select(
        key, "rep_before", "sub_region_before", "rep_after", "sub_region_after",
        F.coalesce("n_lines", F.lit(0).cast("long")).alias("n_lines"),
        F.coalesce("billed_amount", F.lit(0).cast(MONEY)).alias("billed_amount"),
    )
