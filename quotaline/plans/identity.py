"""Which customer numbers of the ERPs belong to one real customer.

Numbers are linked by a tax id they share, or by a postal code together with nearly
the same name. Tax ids and names are nodes of the link graph themselves, so a value
shared by many customers adds one link each and not one per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaline.config import ErpARules
from quotaline.functions.rules import name_collapse
from quotaline.functions.text import clean, clean_upper
from quotaline.operators.components import components
from quotaline.operators.similar import similar_pairs
from quotaline.sources.publish import kept
from quotaline.sources.tables import Inputs

CUSTOMER = ["record_source", "customer_number"]


def customer_records(inputs: Inputs) -> DataFrame:
    """Every customer record of the three ERPs with its name, postal code and tax ids as compared: trimmed, upper case."""

    def records(table: DataFrame, source: str, number: str, name: str, postal_code: str, *tax_ids: str) -> DataFrame:
        return table.select(
            F.lit(source).alias("record_source"), clean(number).alias("customer_number"), clean_upper(name).alias("name"),
            clean_upper(postal_code).alias("postal_code"), F.array(*[_tax_id(c) for c in tax_ids]).cast("array<string>").alias("tax_ids"),
        ).where("customer_number <> ''")

    a = records(inputs.erp_a_customers, "ERP_A", "customer_id", "customer_name", "postal_code")
    b = records(inputs.erp_b_customers, "ERP_B", "customer_id", "customer_name", "postal_code", "individual_tax_id", "company_tax_id")
    c = records(
        inputs.erp_c_customer_master, "ERP_C", "bill_to_customer_number", "bill_to_customer_name", "bill_to_location_postal_code", "tax_id"
    )
    return a.unionByName(b).unionByName(c)


def _tax_id(column: str) -> Column:
    return F.upper(F.regexp_replace(column, "[^0-9A-Za-z]", ""))


def customer_identity(inputs: Inputs, rules: ErpARules = ErpARules()) -> DataFrame:
    """One row per customer number with the identity it belongs to.

    An identity is named after its first customer by source and number, and counts its
    customers and ERPs. Customers are linked if they share a tax id (for ERP_A those of
    their invoices), or a postal code on records whose names differ by at most one edit
    per ten full characters; links of links count. Only the case of customer numbers
    matters. Accounts that stand for private individuals at large link to none.
    """
    node = F.concat_ws(" ", *CUSTOMER)
    records = kept(customer_records(inputs).withColumn("node", node), "customers")
    customers = records.groupBy("node", *CUSTOMER).agg(F.bool_or(F.coalesce(name_collapse(F.col("name"), rules) == rules.private_label, F.lit(False))).alias("private"))
    customers = kept(customers, "customers")
    linkable = customers.where("not private").select("node")

    invoiced = inputs.erp_a_invoices.select(F.lit("ERP_A").alias("record_source"), clean("customer_id").alias("customer_number"), _tax_id("tax_id").alias("tax_id"))
    tax_ids = records.select("node", F.explode("tax_ids").alias("tax_id")).unionByName(invoiced.select(node.alias("node"), "tax_id").distinct())
    by_tax = tax_ids.where("tax_id <> ''").select("node", F.concat(F.lit("tax "), "tax_id").alias("shared"))
    named = records.where("name <> '' and postal_code <> ''").select(
        "node", "postal_code", "name", F.concat(F.lit("name "), F.sha2(F.concat_ws("\n", "postal_code", "name"), 256)).alias("shared")
    )
    named = named.join(linkable, "node", "left_semi")
    alike = kept(similar_pairs(named.select("shared", "postal_code", "name").distinct(), "shared", "postal_code", "name"), "alike")
    values = by_tax.join(linkable, "node", "left_semi").unionByName(named.select("node", "shared"))
    # Most values belong to one customer only and link nothing: they are left out of the graph.
    linking = values.groupBy("shared").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last").select("shared")
    linking = linking.unionByName(alike.select(F.explode(F.array("a", "b")).alias("shared")))
    links = values.join(linking, "shared", "left_semi").select(F.col("node").alias("a"), F.col("shared").alias("b")).unionByName(alike)

    found = customers.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    found = kept(found.select(*CUSTOMER, "component"), "identities")
    identities = found.groupBy("component").agg(
        F.min(F.struct(*CUSTOMER)).alias("first"), F.count("*").alias("n_customers"), F.count_distinct("record_source").cast("int").alias("n_sources")
    )
    return found.join(identities, "component").select(
        *CUSTOMER, F.col("first.record_source").alias("identity_source"), F.col("first.customer_number").alias("identity_number"), "n_customers", "n_sources"
    )
