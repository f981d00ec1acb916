"""Declared schemas of the raw inputs and of the published layers.

Inputs are read under these schemas and outputs are conformed to them by name,
so a column added, renamed or retyped upstream fails loudly instead of shifting
positions or turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from quotaline.functions.values import MONEY


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


def _strings(*names: str) -> list[tuple[str, object]]:
    return [(n, StringType()) for n in names]


S, D, L = StringType(), DateType(), LongType()

INPUTS: dict[str, StructType] = {
    "erp_a_invoices": _schema(
        ("source_row_id", L),
        *_strings("origin_country", "customer_id", "gl_class", "tax_id", "country_code", "state_code"),
        ("transaction_date", D),
    ),
    "erp_a_customers": _schema(
        *_strings(
            "customer_id", "customer_name", "postal_code", "city",
            "customer_type_l1", "customer_type_l2", "customer_type_l3",
        )
    ),
    "erp_b_invoices": _schema(
        ("source_row_id", L),
        ("customer_id", S),
        ("transaction_date", D),
        *_strings("profit_center", "accounting_classification"),
    ),
    "erp_b_customers": _schema(
        *_strings(
            "customer_id", "customer_name", "country", "state", "city",
            "postal_code", "individual_tax_id", "company_tax_id",
        )
    ),
    "erp_b_rep_contracts": _schema(
        ("source_row_id", L),
        *_strings("customer_id_norm", "account_owner", "account_group"),
        ("report_date", D),
    ),
    "erp_b_profit_centers": _schema(*_strings("profit_center", "segment")),
    "erp_c_customer_master": _schema(
        ("source_row_id", L),
        *_strings(
            "sales_org_name", "s1_entity", "pl_country", "bill_to_customer_number",
            "ship_to_customer_number", "bill_to_customer_name", "bill_to_location_country",
            "bill_to_location_postal_code", "bill_to_location_state", "bill_to_location_city",
            "tax_id", "tax_id_type", "customer_segment", "business_unit", "intercompany_flag",
        ),
        ("inclusion_date", D),
    ),
    "sales_quota_excel_loaded": _schema(
        *_strings("plan_month", "sales_rep", "sub_region", "quota_amount_reporting")
    ),
    "stn_billings": _schema(
        ("billing_line_id", L),
        *_strings("record_source"),
        ("transaction_date", D),
        *_strings(
            "transaction_type", "invoice_number", "product_key", "product_title",
            "bill_to_customer_number", "bill_to_customer_name", "bill_to_location_country",
            "bill_to_location_state", "bill_to_location_city", "functional_currency",
        ),
        ("quantity_net", MONEY),
        ("amount_net_local", MONEY),
        ("amount_net_reporting", MONEY),
        ("business_unit", S),
    ),
}

# The log of later changes to billing lines: the change, then the line's new values.
BILLING_CHANGES = StructType([StructField("change_id", L), StructField("change_type", S), *INPUTS["stn_billings"].fields])

# The 20-column customer contract every per-source master conforms to.
CUSTOMER_MASTER = _schema(
    *_strings(
        "record_source", "sales_org_name", "s1_entity", "pl_country",
        "bill_to_customer_number", "ship_to_customer_number", "bill_to_customer_name",
        "bill_to_location_country", "ship_to_location_country", "bill_to_location_postal_code",
        "bill_to_location_state", "bill_to_location_city", "tax_id", "tax_id_type",
        "customer_segment", "business_unit", "intercompany_flag", "sales_rep", "sub_region",
    ),
    ("inclusion_date", D),
)

SALES_QUOTA = _schema(
    ("plan_month", D), ("sales_rep", S), ("sub_region", S), ("quota_amount_reporting", MONEY)
)

# The tagged fact of actual and quota rows.
ALLOCATION = _schema(
    ("record_source", S),
    ("event_date", D),
    *_strings(
        "transaction_type", "invoice_number", "product_key", "product_title",
        "bill_to_customer_number", "bill_to_customer_name", "bill_to_location_country",
        "bill_to_location_state", "bill_to_location_city", "functional_currency",
    ),
    ("total_quantity", MONEY),
    ("total_amount_local", MONEY),
    ("total_amount_reporting", MONEY),
    *_strings("business_unit", "pl_region_l1", "sub_region", "sales_rep"),
    ("quota_amount_reporting", MONEY),
)

PERFORMANCE = _schema(
    ("plan_month", D),
    ("sub_region", S),
    ("sales_rep", S),
    ("actual_amount_reporting", MONEY),
    ("quota_amount_reporting", MONEY),
    ("attainment_pct", MONEY),
)
