"""Single steps of the models, runnable on their own over the raw tables.

Each function exposes one operator or rule exactly as the models use it, so a
data steward can inspect what a rule does to every input row: the cleaning of
keys, a scope filter, a join, a top-1 pick or one business rule. They take
``(spark, root)`` like the models and call the same code the models call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaline.config import DEFAULT_PLAN, Plan
from quotaline.functions import rules as R
from quotaline.functions.text import clean, clean_upper, contains_any, is_present, starts_with_any
from quotaline.functions.values import month_of, parse_iso_date, parse_plain_decimal
from quotaline.operators.scope import drop_blank, in_cycle, in_segment, region_test, since
from quotaline.operators.spread import spread_join
from quotaline.plans import allocation as A
from quotaline.plans import masters
from quotaline.plans.quota import sales_quota as type_quota
from quotaline.sources.tables import Inputs

# Projections, tags and padding -------------------------------------------------------------------


def project_rename(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return masters.normalize_invoices_a(Inputs(spark, root).erp_a_invoices)


def constant_tags(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    b = plan.erp_b
    return Inputs(spark, root).erp_b_invoices.select(
        "source_row_id",
        F.lit("ERP_B").alias("record_source"),
        F.lit(b.sales_org_name).alias("sales_org_name"),
        F.lit(b.s1_entity).alias("s1_entity"),
        F.lit(b.pl_country).alias("pl_country"),
        F.lit(masters.CORE).alias("business_unit"),
    )


def typed_null_pad(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    quota = type_quota(Inputs(spark, root).sales_quota_excel_loaded)
    return A.quota_allocation_rows(quota, plan.scope, cycle_only=False)


# Filters and predicates --------------------------------------------------------------------------


def segment_scope(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    lines = in_segment(Inputs(spark, root).stn_billings, plan.scope.segment)
    return lines.select(
        "billing_line_id", "record_source", "transaction_date", "bill_to_customer_number",
        "amount_net_reporting", "business_unit",
    )


def blank_key_filter(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return drop_blank(Inputs(spark, root).erp_a_invoices, "customer_id").select("source_row_id", "customer_id")


def history_floor(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    inv = since(Inputs(spark, root).erp_b_invoices, "transaction_date", plan.erp_b.history_floor)
    return inv.select("source_row_id", "customer_id", "transaction_date")


def quota_not_null(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return Inputs(spark, root).sales_quota_excel_loaded.where(F.col("quota_amount_reporting").isNotNull())


def cycle_scope(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    lines = in_cycle(Inputs(spark, root).stn_billings, "transaction_date", plan.scope.cycle)
    return lines.select("billing_line_id", "record_source", "transaction_date", "amount_net_reporting")


def source_carve_out(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    tagged = rep_attribution_join(spark, root, plan)
    kept = tagged.where(region_test(F.col("record_source"), F.col("sales_rep"), plan.scope))
    return kept.select("billing_line_id", "record_source", "bill_to_customer_number", "sales_rep", "sub_region")


def in_list_predicate(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    inv = Inputs(spark, root).erp_b_invoices
    return inv.select(
        "source_row_id", "profit_center",
        F.col("profit_center").isin(*plan.erp_b.direct_profit_centers).alias("is_direct"),
    )


def like_predicate(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    cust = Inputs(spark, root).erp_a_customers.select("customer_id", clean_upper("customer_name").alias("name_upper"))
    n = F.col("name_upper")
    return cust.select(
        "customer_id",
        "name_upper",
        starts_with_any(n, ("CONSUMER",)).alias("starts_consumer"),
        starts_with_any(n, ("ECOMMERCE",)).alias("starts_ecommerce"),
        contains_any(n, ("CASH SALE",)).alias("has_cash_sale"),
        contains_any(n, ("BOOK",)).alias("has_book"),
        contains_any(n, ("DISTR",)).alias("has_distr"),
    )


# Joins -------------------------------------------------------------------------------------------


def invoice_customer_join(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    i = Inputs(spark, root)
    inv = i.erp_a_invoices.select("source_row_id", clean("customer_id").alias("customer_key"))
    cust = i.erp_a_customers.select(
        F.col("customer_id").alias("customer_key"), "customer_name", "city", "customer_type_l1", "customer_type_l3"
    )
    j = spread_join(inv, cust, ["customer_key"], "source_row_id")
    return j.select("source_row_id", "customer_key", "customer_name", "city", "customer_type_l1", "customer_type_l3")


def latest_contract_join(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    i = Inputs(spark, root)
    inv = i.erp_b_invoices.select("source_row_id", clean("customer_id").alias("customer_key"))
    latest = masters.latest_contract(i.erp_b_rep_contracts).select(
        F.col("customer_id_norm").alias("customer_key"), "account_owner", "account_group", "report_date"
    )
    j = spread_join(inv, latest, ["customer_key"], "source_row_id")
    return j.select("source_row_id", "customer_key", "account_owner", "account_group", "report_date")


def profit_center_semi_join(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    i = Inputs(spark, root)
    kept = masters.core_profit_center_invoices(i.erp_b_invoices, i.erp_b_profit_centers, plan.scope.segment)
    return kept.select("source_row_id", "customer_id", "profit_center")


def rep_attribution_join(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    i = Inputs(spark, root)
    lines = i.stn_billings.select("billing_line_id", "record_source", "bill_to_customer_number", "amount_net_reporting")
    tagged = A.attribute_lines(lines, masters.build_customer_master(i, plan))
    return tagged.select(
        "billing_line_id", "record_source", "bill_to_customer_number", "amount_net_reporting", "sales_rep", "sub_region"
    )


def cycle_cross_join(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    """Billing lines paired with the cycle bounds and kept inside them.

    The parameter table has exactly one row, so pairing is a projection of its
    two values as literals; Catalyst then pushes the range into the scan.
    """
    cycle = plan.scope.cycle
    lines = Inputs(spark, root).stn_billings.select(
        "billing_line_id",
        "transaction_date",
        F.lit(cycle.start).alias("cycle_start"),
        F.lit(cycle.end).alias("cycle_end"),
    )
    return lines.where(
        (F.col("cycle_start") <= F.col("transaction_date")) & (F.col("transaction_date") <= F.col("cycle_end"))
    )


# Windows -----------------------------------------------------------------------------------------


def latest_invoice_a(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    latest = masters.latest_invoice_a(Inputs(spark, root).erp_a_invoices, plan.erp_a)
    return latest.select(
        F.col("country_origin").alias("origin_country"), "customer_key", "source_row_id", "inclusion_date"
    )


def latest_contract(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    latest = masters.latest_contract(Inputs(spark, root).erp_b_rep_contracts)
    return latest.select("customer_id_norm", "source_row_id", "account_owner", "account_group", "report_date")


def latest_invoice_b(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    i = Inputs(spark, root)
    return masters.latest_invoice_b(i.erp_b_invoices, i.erp_b_profit_centers, plan.erp_b)


# Scalar functions --------------------------------------------------------------------------------


def trim_keys(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return Inputs(spark, root).erp_a_customers.select(
        "customer_id", clean("customer_id").alias("customer_key"), clean("postal_code").alias("postal_code")
    )


def upper_trim(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return Inputs(spark, root).erp_a_customers.select(
        "customer_id", clean_upper("customer_name").alias("name_clean"), clean_upper("city").alias("city_clean")
    )


def non_blank_length(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return Inputs(spark, root).erp_b_customers.select(
        "customer_id", "individual_tax_id", is_present("individual_tax_id").alias("has_individual_tax_id")
    )


def month_trunc(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return Inputs(spark, root).stn_billings.select(
        "billing_line_id", "transaction_date", month_of("transaction_date").alias("month_start")
    )


def cast_date(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return Inputs(spark, root).sales_quota_excel_loaded.select(
        "plan_month", parse_iso_date("plan_month").alias("plan_month_date")
    )


def cast_numeric(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return Inputs(spark, root).sales_quota_excel_loaded.select(
        "quota_amount_reporting", parse_plain_decimal("quota_amount_reporting").alias("quota_amount")
    )


# Business rules ----------------------------------------------------------------------------------


def gl_segment(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return Inputs(spark, root).erp_a_invoices.select(
        "source_row_id", "gl_class", R.gl_segment(F.col("gl_class"), plan.erp_a).alias("business_unit")
    )


def org_decode(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    org, entity, country = R.org_decode(F.col("origin_country"), plan.erp_a)
    return Inputs(spark, root).erp_a_invoices.select(
        "source_row_id", "origin_country", org.alias("sales_org_name"), entity.alias("s1_entity"),
        country.alias("pl_country"),
    )


def name_collapse(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return Inputs(spark, root).erp_a_customers.select(
        "customer_id", "customer_name",
        R.name_collapse(clean_upper("customer_name"), plan.erp_a).alias("bill_to_customer_name"),
    )


def channel_a(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    seg = R.channel_a(clean_upper("customer_name"), F.col("customer_type_l1"), F.col("customer_type_l3"), plan.erp_a)
    return Inputs(spark, root).erp_a_customers.select("customer_id", seg.alias("customer_segment"))


def intercompany_a(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return Inputs(spark, root).erp_a_customers.select(
        "customer_id", "customer_type_l3",
        R.intercompany_a(F.col("customer_type_l3"), plan.erp_a).alias("intercompany_flag"),
    )


def rep_by_geography(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    inv = Inputs(spark, root).erp_a_invoices.select(
        "source_row_id", "origin_country", clean_upper("country_code").alias("bill_country")
    )
    rep = R.rep_by_geography(F.col("origin_country"), F.col("bill_country"), plan.erp_a)
    return inv.select("source_row_id", "origin_country", "bill_country", rep.alias("sales_rep"))


def sub_region_by_geography(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    inv = Inputs(spark, root).erp_a_invoices.select(
        "source_row_id", "origin_country", clean_upper("country_code").alias("bill_country")
    )
    region = R.sub_region_by_geography(F.col("origin_country"), F.col("bill_country"), plan.erp_a)
    return inv.select("source_row_id", "origin_country", "bill_country", region.alias("sub_region"))


def ship_to_mirror(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    master = masters.build_customer_master(Inputs(spark, root), plan)
    return master.select(
        "record_source", "bill_to_customer_number", "ship_to_customer_number",
        "bill_to_location_country", "ship_to_location_country",
    )


def account_group_name(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    i = Inputs(spark, root)
    cust = i.erp_b_customers.select("customer_id", "customer_name")
    latest = masters.latest_contract(i.erp_b_rep_contracts).select("customer_id_norm", "account_group")
    j = cust.join(latest, cust["customer_id"] == latest["customer_id_norm"], "left")
    return j.select(
        "customer_id", "customer_name", "account_group",
        R.account_group_name(F.col("account_group"), F.col("customer_name")).alias("bill_to_customer_name"),
    )


def default_country(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return Inputs(spark, root).erp_b_customers.select(
        "customer_id", "country", R.default_country(F.col("country"), plan.erp_b).alias("bill_to_location_country")
    )


def tax_id_resolve(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    tax_id, kind = R.tax_id_resolve(F.col("individual_tax_id"), F.col("company_tax_id"))
    return Inputs(spark, root).erp_b_customers.select("customer_id", tax_id.alias("tax_id"), kind.alias("tax_id_type"))


def channel_b(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    i = Inputs(spark, root)
    inv = i.erp_b_invoices.select("source_row_id", clean("customer_id").alias("customer_key"), "profit_center")
    cust = i.erp_b_customers.select(F.col("customer_id").alias("customer_key"), "individual_tax_id")
    j = spread_join(inv, cust, ["customer_key"], "source_row_id")
    seg = R.channel_b(F.col("customer_key"), F.col("profit_center"), F.col("individual_tax_id"), plan.erp_b)
    return j.select("source_row_id", "customer_key", seg.alias("customer_segment"))


def intercompany_b(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    return Inputs(spark, root).erp_b_invoices.select(
        "source_row_id", "accounting_classification",
        R.intercompany_b(F.col("accounting_classification"), plan.erp_b).alias("intercompany_flag"),
    )


def rep_by_contract(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    latest = masters.latest_contract(Inputs(spark, root).erp_b_rep_contracts)
    return latest.select("customer_id_norm", R.rep_by_contract(F.col("account_owner"), plan.erp_b).alias("sales_rep"))


def sub_region_by_owner(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    latest = masters.latest_contract(Inputs(spark, root).erp_b_rep_contracts)
    return latest.select(
        "customer_id_norm", "account_owner",
        R.sub_region_by_owner(F.col("account_owner"), plan.erp_b).alias("sub_region"),
    )


def constant_territory(spark: SparkSession, root: str, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    rep, region = R.constant_territory(plan.erp_c)
    return Inputs(spark, root).erp_c_customer_master.select(
        "source_row_id", rep.alias("sales_rep"), region.alias("sub_region")
    )
