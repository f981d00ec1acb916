"""Tiered rep resolution: a direct field, else geography, else customer type, else Unassigned.

The masters each use one method per ERP. This job resolves every customer of
the invoice-driven ERPs through the full cascade and reports which tier
decided, which shows where direct assignments are missing and the fallbacks
carry the territory.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaline.config import ErpARules, ErpBRules
from quotaline.functions import rules as R
from quotaline.functions.text import clean, clean_upper
from quotaline.operators.latest import latest_per_key


def resolve_rep(df: DataFrame, tiers: Sequence[tuple[str, Column]], default: str = "Unassigned") -> DataFrame:
    """Adds ``sales_rep`` (the first non-NULL tier, else ``default``) and ``decided_by``."""
    rep = F.coalesce(*[expr for _, expr in tiers], F.lit(default))
    decided = F.coalesce(*[F.when(expr.isNotNull(), F.lit(name)) for name, expr in tiers], F.lit("default"))
    return df.withColumn("sales_rep", rep).withColumn("decided_by", decided)


@dataclass(frozen=True)
class CascadeRules:
    """Labels of the customer-type tier: channel -> rep; Unclassified gives no rep."""

    channel_reps: tuple[tuple[str, str], ...] = (
        ("Direct", "Rep — Direct Accounts"),
        ("Distributor", "Rep — Distributors"),
        ("Retail", "Rep — Retail"),
    )
    default_rep: str = "Unassigned"


def _geography_rep(origin: Column, bill: Column, rules: ErpARules) -> Column:
    """The geography rule without its catch-all, so unlisted places fall to the next tier."""
    branches = [(origin == rules.home_origin, F.lit(rules.home_rep))]
    branches += [
        ((origin == rules.cluster_origin) & bill.isin(*codes), F.lit(rep)) for rep, codes in rules.cluster_reps
    ]
    return R.first_match(branches)


def _type_rep(channel: Column, rules: CascadeRules) -> Column:
    return R.first_match([(channel == name, rep) for name, rep in rules.channel_reps])


def rep_cascade(
    a_customers: DataFrame,
    a_invoices: DataFrame,
    b_customers: DataFrame,
    b_contracts: DataFrame,
    rules_a: ErpARules = ErpARules(),
    rules: CascadeRules = CascadeRules(),
    rules_b: ErpBRules = ErpBRules(),
) -> DataFrame:
    """One row per ERP_A and ERP_B customer id with each tier's rep, the result and its tier."""
    # ERP_A: no direct field; geography from the customer's latest invoice; type from the channel rule.
    inv = a_invoices.select(
        clean("customer_id").alias("customer_key"),
        "origin_country",
        clean_upper("country_code").alias("bill_country"),
        "transaction_date",
        "source_row_id",
    )
    latest = latest_per_key(inv, ["customer_key"], "transaction_date", ["source_row_id"])
    cust_a = a_customers.groupBy("customer_id").agg(
        F.min(F.struct("customer_name", "customer_type_l1", "customer_type_l3")).alias("c")
    )
    a = cust_a.join(latest, cust_a["customer_id"] == latest["customer_key"], "left")
    channel = R.channel_a(clean_upper(F.col("c.customer_name")), F.col("c.customer_type_l1"), F.col("c.customer_type_l3"), rules_a)
    a = a.select(
        F.lit("ERP_A").alias("record_source"),
        "customer_id",
        F.lit(None).cast("string").alias("direct_rep"),
        _geography_rep(F.col("origin_country"), F.col("bill_country"), rules_a).alias("geography_rep"),
        _type_rep(channel, rules).alias("customer_type_rep"),
    )
    # ERP_B: the latest contract owner; else the customer's country; else the channel its key and tax id tell.
    contract = latest_per_key(b_contracts, ["customer_id_norm"], "report_date", ["source_row_id"])
    cust_b = b_customers.groupBy("customer_id").agg(F.min(F.struct("country", "individual_tax_id")).alias("c"))
    channel = R.channel_b(clean("customer_id"), F.lit(None).cast("string"), F.col("c.individual_tax_id"), rules_b)
    b = cust_b.join(contract, cust_b["customer_id"] == contract["customer_id_norm"], "left").select(
        F.lit("ERP_B").alias("record_source"),
        "customer_id",
        F.col("account_owner").alias("direct_rep"),
        R.first_match([(clean_upper("c.country").isin(*codes), rep) for rep, codes in rules_a.cluster_reps]).alias(
            "geography_rep"
        ),
        _type_rep(channel, rules).alias("customer_type_rep"),
    )
    tiers = [
        ("direct", F.col("direct_rep")),
        ("geography", F.col("geography_rep")),
        ("customer_type", F.col("customer_type_rep")),
    ]
    return resolve_rep(a.unionByName(b), tiers, rules.default_rep)
