"""A hand-worked example: every rule of the masters, the allocation and the mart.

The rows are made up for the test. Quoted spaces and lower-case codes are
deliberate dirt; the expected results were worked out by hand from the rules.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from builders import d, inputs
from quotaline.config import Plan
from quotaline.plans import allocation as A
from quotaline.plans import marts as M
from quotaline.plans import masters, quality
from quotaline.plans.quota import sales_quota

TABLES = {
    "erp_a_invoices": [
        dict(origin_country="A1", customer_id=" 100 ", gl_class="CORE_A", country_code="a1", transaction_date=d("2025-03-01")),
        dict(origin_country="A2", customer_id="200", gl_class="CORE_B", country_code="aa", transaction_date=d("2025-01-10")),
        dict(origin_country="A2", customer_id="200", gl_class=" CORE_C ", country_code=" xx ", transaction_date=d("2025-06-01")),
        dict(origin_country="A2", customer_id="200", gl_class="LANG_A", country_code="gg", transaction_date=d("2025-09-01")),
        dict(origin_country="A1", customer_id="300", gl_class="CORE_A", country_code="a1", transaction_date=d("2025-02-01")),
        dict(origin_country="A2", customer_id="300", gl_class="CORE_A", country_code="qq", transaction_date=d("2025-04-01")),
        dict(origin_country="A2", customer_id="  ", gl_class="CORE_A", country_code="xx", transaction_date=d("2025-05-01")),
    ],
    "erp_a_customers": [
        dict(customer_id="100", customer_name="Ecommerce web"),
        dict(customer_id="200", customer_name="Andes Book Distr", customer_type_l3="RET"),
    ],
    "erp_b_invoices": [
        dict(customer_id="500", transaction_date=d("2025-05-01"), profit_center="PC_CORE"),
        dict(customer_id="600", transaction_date=d("2025-05-01"), profit_center="PC_DIRECT_1"),
        dict(customer_id="700", transaction_date=d("2018-12-31"), profit_center="PC_CORE"),
    ],
    "erp_b_customers": [
        dict(customer_id="500", customer_name="Loja Sul", individual_tax_id=" ", company_tax_id="99"),
        dict(customer_id="600", customer_name="Ana", individual_tax_id="11"),
    ],
    "erp_b_rep_contracts": [
        dict(customer_id_norm="500", account_owner="Rep — North B", report_date=d("2026-01-05")),
        dict(customer_id_norm="500", account_owner="Rep — South B", account_group="Grupo Sul", report_date=d("2026-03-02")),
    ],
    "erp_b_profit_centers": [
        dict(profit_center="PC_CORE", segment="CORE_SEGMENT"),
        dict(profit_center="PC_CORE", segment="CORE_SEGMENT"),
        dict(profit_center="PC_DIRECT_1", segment="CORE_SEGMENT"),
    ],
    "erp_c_customer_master": [
        dict(bill_to_customer_number="900", bill_to_customer_name="Sur SA", customer_segment="Retail", business_unit="CORE_SEGMENT"),
        dict(bill_to_customer_number="901", bill_to_customer_name="Otra SA", customer_segment="Retail", business_unit="OTHER_SEGMENT"),
    ],
    "stn_billings": [
        dict(record_source="ERP_A", bill_to_customer_number="100", transaction_date=d("2026-01-01"), business_unit="CORE_SEGMENT", amount_net_reporting=100),
        dict(record_source="ERP_A", bill_to_customer_number="100", transaction_date=d("2026-01-20"), business_unit="CORE_SEGMENT", amount_net_reporting=-20),
        dict(record_source="ERP_A", bill_to_customer_number="300", transaction_date=d("2026-01-31"), business_unit="CORE_SEGMENT", amount_net_reporting=50),
        dict(record_source="ERP_A", bill_to_customer_number="200", transaction_date=d("2026-12-31"), business_unit="CORE_SEGMENT", amount_net_reporting=70),
        dict(record_source="ERP_B", bill_to_customer_number="500", transaction_date=d("2026-01-10"), business_unit="CORE_SEGMENT", amount_net_reporting=200),
        dict(record_source="ERP_B", bill_to_customer_number="700", transaction_date=d("2026-01-11"), business_unit="CORE_SEGMENT", amount_net_reporting=30),
        dict(record_source="ERP_C", bill_to_customer_number="900", transaction_date=d("2026-02-01"), business_unit="CORE_SEGMENT", amount_net_reporting=40),
        dict(record_source="ERP_GLOBAL", bill_to_customer_number="100", transaction_date=d("2026-01-15"), business_unit="CORE_SEGMENT", amount_net_reporting=999),
        dict(record_source="ERP_A", bill_to_customer_number="100", transaction_date=d("2025-12-31"), business_unit="CORE_SEGMENT", amount_net_reporting=999),
        dict(record_source="ERP_A", bill_to_customer_number="100", transaction_date=d("2026-01-15"), business_unit="OTHER_SEGMENT", amount_net_reporting=999),
    ],
    "sales_quota_excel_loaded": [
        dict(plan_month="2026-01-01", sales_rep="Rep — Country A1", sub_region="Country A1", quota_amount_reporting="200"),
        dict(plan_month="2026-01-01", sales_rep="Rep — South B", sub_region="Country B — South", quota_amount_reporting="100"),
        dict(plan_month="2026-01-15", sales_rep="Rep — South B", sub_region="Country B — South", quota_amount_reporting="200"),
        dict(plan_month="2026-01-01", sales_rep="Rep — North B", sub_region="Country B — North", quota_amount_reporting="100"),
        dict(plan_month="2026-02-01", sales_rep="Rep — Southern Cluster", sub_region="Southern Cluster", quota_amount_reporting=None),
        dict(plan_month="2027-01-01", sales_rep="Rep — Country A1", sub_region="Country A1", quota_amount_reporting="500"),
    ],
}


@pytest.fixture(scope="module")
def example(spark):
    return inputs(spark, TABLES)


def test_customer_master(example):
    master = masters.build_customer_master(example, Plan())
    got = sorted(
        tuple(r)
        for r in master.select(
            "record_source", "bill_to_customer_number", "bill_to_customer_name", "customer_segment",
            "tax_id_type", "sales_rep", "sub_region",
        ).collect()
    )
    assert got == sorted([
        ("ERP_A", "100", "PRIVATE INDIVIDUAL", "Unclassified", None, "Rep — Country A1", "Country A1"),
        ("ERP_A", "200", "ANDES BOOK DISTR", "Distributor", None, "Rep — Cluster Central", "Multi-Country LATAM"),
        ("ERP_A", "300", None, "Unclassified", None, "Rep — Country A1", "Country A1"),
        ("ERP_A", "300", None, "Unclassified", None, "Unassigned", "Country A2"),
        ("ERP_B", "500", "Grupo Sul", "Unclassified", "company", "Rep — South B", "Country B — South"),
        ("ERP_B", "600", "Ana", "Direct", "individual", "Unassigned", "Country B — Unassigned"),
        ("ERP_C", "900", "Sur SA", "Retail", None, "Rep — Southern Cluster", "Southern Cluster"),
    ], key=str)


def test_allocation_has_fan_out_and_quota_rows(example):
    master = masters.build_customer_master(example, Plan())
    alloc = A.rep_allocation(example.stn_billings, master, sales_quota(example.sales_quota_excel_loaded))
    rows = alloc.collect()
    assert len(rows) == 12
    assert sum(r.record_source == "QUOTA" for r in rows) == 4


EXPECTED_MART = {
    (d("2026-01-01"), "Country A1", "Rep — Country A1"): ("130", "200", "0.650000000"),
    (d("2026-01-01"), "Country A2", "Unassigned"): ("50", "0", None),
    (d("2026-01-01"), "Country B — South", "Rep — South B"): ("200", "300", "0.666666667"),
    (d("2026-01-01"), "Country B — North", "Rep — North B"): ("0", "100", "0E-9"),
    (d("2026-01-01"), None, None): ("30", "0", None),
    (d("2026-02-01"), "Southern Cluster", "Rep — Southern Cluster"): ("40", "0", None),
    (d("2026-12-01"), "Multi-Country LATAM", "Rep — Cluster Central"): ("70", "0", None),
}


def _mart_rows(df):
    return {
        (r.plan_month, r.sub_region, r.sales_rep): (r.actual_amount_reporting, r.quota_amount_reporting, r.attainment_pct)
        for r in df.collect()
    }


def _expected():
    return {k: tuple(None if v is None else Decimal(v) for v in vals) for k, vals in EXPECTED_MART.items()}


def test_performance_from_cells(example):
    master = masters.build_customer_master(example, Plan())
    cells = A.attributed_cells(example.stn_billings, master)
    mart = M.rep_performance(A.measures_from_cells(cells, sales_quota(example.sales_quota_excel_loaded)))
    assert _mart_rows(mart) == _expected()


def test_performance_from_line_level_allocation(example):
    master = masters.build_customer_master(example, Plan())
    alloc = A.rep_allocation(example.stn_billings, master, sales_quota(example.sales_quota_excel_loaded))
    assert _mart_rows(M.rep_performance(A.measures_from_allocation(alloc))) == _expected()


def test_reconciliation_reports_the_fan_out_excess(example):
    master = masters.build_customer_master(example, Plan())
    rec = quality.reconcile_actuals(example.stn_billings, sales_quota(example.sales_quota_excel_loaded), master)
    rows = {(r.plan_month, r.record_source): r for r in rec.collect()}
    a_jan = rows[(d("2026-01-01"), "ERP_A")]
    assert a_jan.excess_amount == Decimal("50")
    assert a_jan.allocated_amount == Decimal("180")
    g_jan = rows[(d("2026-01-01"), "ERP_GLOBAL")]
    assert g_jan.dropped_amount == Decimal("999") and g_jan.allocated_rows == 0
    for r in rows.values():
        assert r.allocated_amount == r.billed_amount - r.dropped_amount + r.excess_amount
    total = sum(r.allocated_amount for r in rows.values() if r.record_source != "QUOTA")
    assert total == Decimal("520")


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_gaps_and_fan_out_by_customer(example):
    master = masters.build_customer_master(example, Plan())
    lost = quality.unattributed_billings(A.attributed_cells(example.stn_billings, master))
    assert _rows(lost, "record_source", "bill_to_customer_number", "n_lines", "amount_reporting", "first_date", "last_date") == [
        ("ERP_B", "700", 1, Decimal(30), d("2026-01-11"), d("2026-01-11"))
    ]
    # Customer 300 was invoiced under both origins, so its one line counts twice.
    twice = quality.attribution_fanout(example.stn_billings, master)
    columns = ("record_source", "bill_to_customer_number", "n_master_rows", "n_reps", "n_lines", "billed_amount", "excess_amount")
    assert _rows(twice, *columns) == [("ERP_A", "300", 2, 2, 1, Decimal(50), Decimal(50))]


def test_master_check_counts(example):
    found = quality.master_contract_check(masters.build_customer_master(example, Plan()))
    rows = {(r.record_source, r.check): (r.n_keys, r.n_rows) for r in found.collect()}
    assert len(rows) == 9
    assert {k: v for k, v in rows.items() if v != (0, 0)} == {("ERP_A", "duplicate_key"): (1, 2), ("ERP_A", "conflicting_rep"): (1, 2)}


def test_reps_by_source_and_holes_in_the_plan(example):
    master = masters.build_customer_master(example, Plan())
    cells = A.attributed_cells(example.stn_billings, master)
    measures = A.measures_from_cells(cells, sales_quota(example.sales_quota_excel_loaded))
    reps = M.cross_source_reps(measures)
    assert _rows(reps, "sales_rep", "actual_erp_a", "actual_erp_b", "actual_erp_c", "actual_erp_global", "actual_total", "n_sources") == sorted(
        [
            ("Rep — Country A1", Decimal(130), Decimal(0), Decimal(0), Decimal(0), Decimal(130), 1),
            ("Unassigned", Decimal(50), Decimal(0), Decimal(0), Decimal(0), Decimal(50), 1),
            ("Rep — Cluster Central", Decimal(70), Decimal(0), Decimal(0), Decimal(0), Decimal(70), 1),
            ("Rep — South B", Decimal(0), Decimal(200), Decimal(0), Decimal(0), Decimal(200), 1),
            (None, Decimal(0), Decimal(30), Decimal(0), Decimal(0), Decimal(30), 1),
            ("Rep — Southern Cluster", Decimal(0), Decimal(0), Decimal(40), Decimal(0), Decimal(40), 1),
        ],
        key=lambda row: str((row[0],)),
    )
    holes = {(r.plan_month, r.sales_rep): (r.gap, r.actual_rows, r.quota_rows) for r in M.quota_coverage(measures).collect()}
    assert holes == {
        (d("2026-01-01"), "Unassigned"): ("no_quota", 1, 0),
        (d("2026-01-01"), None): ("no_quota", 1, 0),
        (d("2026-02-01"), "Rep — Southern Cluster"): ("no_quota", 1, 0),
        (d("2026-12-01"), "Rep — Cluster Central"): ("no_quota", 1, 0),
        (d("2026-01-01"), "Rep — North B"): ("no_actuals", 0, 1),
    }
