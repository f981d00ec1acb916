"""Customer masters: one conformed record per customer and source ERP.

ERP_A and ERP_B derive their masters from invoices: the latest in-scope invoice
of a customer decides its record, and customer and contract attributes are
attached to that one invoice. The plans deduplicate *before* the joins (the
window keys and order come from the invoice alone), so each join sees at most
one invoice per customer instead of the whole invoice history. ERP_C arrives
conformed and is passed through.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.config import ErpARules, ErpBRules, ErpCRules, Plan
from quotaline.functions import rules as R
from quotaline.functions.text import clean, clean_upper
from quotaline.operators.conform import union_conformed
from quotaline.operators.latest import any_per_key, latest_per_key
from quotaline.operators.scope import drop_blank, since
from quotaline.sources.schemas import CUSTOMER_MASTER

CORE = "CORE_SEGMENT"

# Row-id columns that trace a master row back to the rows that decided it.
TRACE_COLUMNS = ("decided_by_row_id", "contract_row_id")


# ERP_A -------------------------------------------------------------------------------------------


def normalize_invoices_a(invoices: DataFrame) -> DataFrame:
    """ERP_A invoice extract under the names and cleaned values the master uses."""
    return invoices.select(
        "source_row_id",
        F.col("origin_country").alias("country_origin"),
        clean("customer_id").alias("customer_key"),
        clean("gl_class").alias("gl_class"),
        "tax_id",
        clean_upper("country_code").alias("bill_country"),
        clean_upper("state_code").alias("bill_state"),
        F.col("transaction_date").alias("inclusion_date"),
    )


def latest_invoice_a(invoices: DataFrame, rules: ErpARules = ErpARules(), segment: str = CORE) -> DataFrame:
    """Latest in-scope ERP_A invoice per origin country and cleaned customer key."""
    inv = normalize_invoices_a(invoices)
    inv = inv.where(R.gl_segment(F.col("gl_class"), rules) == segment)
    inv = drop_blank(inv, "customer_key")
    return latest_per_key(inv, ["country_origin", "customer_key"], "inclusion_date", ["source_row_id"])


def customer_master_a(
    invoices: DataFrame, customers: DataFrame, rules: ErpARules = ErpARules(), with_row_ids: bool = False
) -> DataFrame:
    """ERP_A master: one row per origin country and customer, reps by geography.

    A key booked under both origins gives two rows, as the source does.
    """
    latest = latest_invoice_a(invoices, rules)
    cust = any_per_key(
        customers.select(
            "customer_id", "customer_name", "postal_code", "city", "customer_type_l1", "customer_type_l3"
        ),
        "customer_id",
    )
    j = latest.join(cust, latest["customer_key"] == cust["customer_id"], "left")
    name = clean_upper(F.col("customer_name"))
    org, entity, country = R.org_decode(F.col("country_origin"), rules)
    origin, bill = F.col("country_origin"), F.col("bill_country")
    cols = [
        F.lit("ERP_A").alias("record_source"),
        org.alias("sales_org_name"),
        entity.alias("s1_entity"),
        country.alias("pl_country"),
        F.col("customer_key").alias("bill_to_customer_number"),
        F.col("customer_key").alias("ship_to_customer_number"),
        R.name_collapse(name, rules).alias("bill_to_customer_name"),
        bill.alias("bill_to_location_country"),
        bill.alias("ship_to_location_country"),
        clean("postal_code").alias("bill_to_location_postal_code"),
        F.col("bill_state").alias("bill_to_location_state"),
        clean_upper("city").alias("bill_to_location_city"),
        F.col("tax_id"),
        F.lit(None).cast("string").alias("tax_id_type"),
        R.channel_a(name, F.col("customer_type_l1"), F.col("customer_type_l3"), rules).alias("customer_segment"),
        F.lit(CORE).alias("business_unit"),
        R.intercompany_a(F.col("customer_type_l3"), rules).alias("intercompany_flag"),
        R.rep_by_geography(origin, bill, rules).alias("sales_rep"),
        R.sub_region_by_geography(origin, bill, rules).alias("sub_region"),
        F.col("inclusion_date"),
    ]
    if with_row_ids:
        cols += [
            F.col("source_row_id").alias("decided_by_row_id"),
            F.lit(None).cast("long").alias("contract_row_id"),
        ]
    return j.select(*cols)


# ERP_B -------------------------------------------------------------------------------------------


def latest_contract(contracts: DataFrame) -> DataFrame:
    """Latest row of the weekly contract log per customer, as stored (NULL is a group)."""
    return latest_per_key(contracts, ["customer_id_norm"], "report_date", ["source_row_id"])


def core_profit_center_invoices(invoices: DataFrame, profit_centers: DataFrame, segment: str = CORE) -> DataFrame:
    """Invoices booked to a profit center of ``segment``; lookup copies never multiply rows."""
    core = profit_centers.where(F.col("segment") == segment).select("profit_center")
    return invoices.join(core, "profit_center", "left_semi")


def latest_invoice_b(
    invoices: DataFrame, profit_centers: DataFrame, rules: ErpBRules = ErpBRules(), segment: str = CORE
) -> DataFrame:
    """Latest core ERP_B invoice since the history floor per cleaned key (NULL and empty are groups)."""
    inv = since(invoices, "transaction_date", rules.history_floor)
    inv = core_profit_center_invoices(inv, profit_centers, segment)
    inv = inv.select(
        clean("customer_id").alias("customer_key"),
        "source_row_id",
        F.col("transaction_date").alias("inclusion_date"),
        "profit_center",
        "accounting_classification",
    )
    return latest_per_key(inv, ["customer_key"], "inclusion_date", ["source_row_id"])


def customer_master_b(
    invoices: DataFrame,
    customers: DataFrame,
    contracts: DataFrame,
    profit_centers: DataFrame,
    rules: ErpBRules = ErpBRules(),
    with_row_ids: bool = False,
) -> DataFrame:
    """ERP_B master: one row per customer key, rep and sub-region from the latest contract.

    The latest contract applies to the whole history, whatever its date.
    """
    latest = latest_invoice_b(invoices, profit_centers, rules)
    cust = any_per_key(
        customers.select(
            "customer_id", "customer_name", "country", "state", "city", "postal_code",
            "individual_tax_id", "company_tax_id",
        ),
        "customer_id",
    )
    contract = latest_contract(contracts).select(
        "customer_id_norm",
        F.col("source_row_id").alias("contract_row_id"),
        "account_owner",
        "account_group",
    )
    j = latest.join(cust, latest["customer_key"] == cust["customer_id"], "left").join(
        contract, latest["customer_key"] == contract["customer_id_norm"], "left"
    )
    tax_id, tax_type = R.tax_id_resolve(F.col("individual_tax_id"), F.col("company_tax_id"))
    country = R.default_country(F.col("country"), rules)
    owner = F.col("account_owner")
    cols = [
        F.lit("ERP_B").alias("record_source"),
        F.lit(rules.sales_org_name).alias("sales_org_name"),
        F.lit(rules.s1_entity).alias("s1_entity"),
        F.lit(rules.pl_country).alias("pl_country"),
        F.col("customer_key").alias("bill_to_customer_number"),
        F.col("customer_key").alias("ship_to_customer_number"),
        R.account_group_name(F.col("account_group"), F.col("customer_name")).alias("bill_to_customer_name"),
        country.alias("bill_to_location_country"),
        country.alias("ship_to_location_country"),
        F.col("postal_code").alias("bill_to_location_postal_code"),
        F.col("state").alias("bill_to_location_state"),
        F.col("city").alias("bill_to_location_city"),
        tax_id.alias("tax_id"),
        tax_type.alias("tax_id_type"),
        R.channel_b(F.col("customer_key"), F.col("profit_center"), F.col("individual_tax_id"), rules).alias(
            "customer_segment"
        ),
        F.lit(CORE).alias("business_unit"),
        R.intercompany_b(F.col("accounting_classification"), rules).alias("intercompany_flag"),
        R.rep_by_contract(owner, rules).alias("sales_rep"),
        R.sub_region_by_owner(owner, rules).alias("sub_region"),
        F.col("inclusion_date"),
    ]
    if with_row_ids:
        cols += [F.col("source_row_id").alias("decided_by_row_id"), F.col("contract_row_id")]
    return j.select(*cols)


# ERP_C -------------------------------------------------------------------------------------------

_ERP_C_COPIED = (
    "sales_org_name", "s1_entity", "pl_country", "bill_to_customer_number", "ship_to_customer_number",
    "bill_to_customer_name", "bill_to_location_country", "bill_to_location_postal_code",
    "bill_to_location_state", "bill_to_location_city", "tax_id", "tax_id_type", "customer_segment",
    "business_unit", "intercompany_flag", "inclusion_date",
)


def customer_master_c(
    master: DataFrame, rules: ErpCRules = ErpCRules(), segment: str = CORE, with_row_ids: bool = False
) -> DataFrame:
    """ERP_C master: core rows passed through, untrimmed and undeduplicated, one territory."""
    rep, region = R.constant_territory(rules)
    kept = master.where(F.col("business_unit") == segment)
    values = {c: F.col(c) for c in _ERP_C_COPIED}
    values.update(
        record_source=F.lit("ERP_C"),
        ship_to_location_country=F.col("bill_to_location_country"),
        sales_rep=rep,
        sub_region=region,
    )
    cols = [values[f.name].cast(f.dataType).alias(f.name) for f in CUSTOMER_MASTER.fields]
    if with_row_ids:
        cols += [F.col("source_row_id").alias("decided_by_row_id"), F.lit(None).cast("long").alias("contract_row_id")]
    return kept.select(*cols)


# Conformed ---------------------------------------------------------------------------------------


def customer_master(*masters: DataFrame, with_row_ids: bool = False) -> DataFrame:
    """Union of per-source masters matched by name into the 20-column contract.

    Every row is kept; a master lacking a contract column fails the union.
    """
    conformed = union_conformed(list(masters), CUSTOMER_MASTER)
    if not with_row_ids:
        return conformed
    names = [*CUSTOMER_MASTER.fieldNames(), *TRACE_COLUMNS]
    return reduce(DataFrame.unionByName, [m.select(*names) for m in masters])


def build_customer_master(inputs, plan: Plan = Plan(), with_row_ids: bool = False) -> DataFrame:
    """The conformed master from the raw ERP tables of ``inputs``."""
    return customer_master(
        customer_master_a(inputs.erp_a_invoices, inputs.erp_a_customers, plan.erp_a, with_row_ids),
        customer_master_b(
            inputs.erp_b_invoices,
            inputs.erp_b_customers,
            inputs.erp_b_rep_contracts,
            inputs.erp_b_profit_centers,
            plan.erp_b,
            with_row_ids,
        ),
        customer_master_c(inputs.erp_c_customer_master, plan.erp_c, with_row_ids=with_row_ids),
        with_row_ids=with_row_ids,
    )
