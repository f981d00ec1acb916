"""The payout reviews on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import pytest

from builders import d, inputs, money, table
from quotaline.config import Plan
from quotaline.plans import masters, refresh, reviews

CORE = dict(gl_class="CORE_A", transaction_date=d("2025-03-01"))


def line(number, amount, day="2026-02-10", source="ERP_B", unit="CORE_SEGMENT", **more):
    return dict(
        record_source=source, bill_to_customer_number=number, amount_net_reporting=amount,
        transaction_date=d(day), business_unit=unit, **more,
    )


@pytest.fixture(scope="module")
def sales(spark):
    return inputs(spark, {
        # Customer 7 is in the ERP_A master twice, once for each origin; A2 invoiced it last.
        "erp_a_invoices": [
            dict(CORE, origin_country="A1", customer_id="7", country_code="a1"),
            dict(CORE, origin_country="A2", customer_id="7", country_code="xx", transaction_date=d("2025-04-01")),
            dict(CORE, origin_country="A1", customer_id="k9", country_code="a1"),
        ],
        "erp_b_invoices": [dict(customer_id=c, transaction_date=d("2025-05-01"), profit_center="PC") for c in ("b1", "b2")],
        "erp_b_profit_centers": [dict(profit_center="PC", segment="CORE_SEGMENT")],
        "erp_b_rep_contracts": [
            dict(customer_id_norm="b1", account_owner="Old", report_date=d("2026-01-05")),
            dict(customer_id_norm="b1", account_owner=None, report_date=d("2026-02-10")),
            dict(customer_id_norm="b1", account_owner="New", report_date=d("2026-03-01")),
            dict(customer_id_norm="b2", account_owner="Undated", report_date=None),
        ],
        "sales_quota_excel_loaded": [
            dict(plan_month="2026-02-01", sales_rep="Rep — Cluster Central", sub_region="Multi-Country LATAM",
                 quota_amount_reporting="8"),
        ],
        "stn_billings": [
            line("7", 4, source="ERP_A", billing_line_id=1),
            line("7", 4, source="ERP_A", billing_line_id=1),
            line("b1", 10, "2026-01-04", billing_line_id=2),
            line("b1", 20, "2026-02-09", billing_line_id=3),
            line("b1", None, "2026-02-10", billing_line_id=4),
            line("b1", 40, "2026-03-01", billing_line_id=5),
            line("b2", 50, "2026-03-01", billing_line_id=6),
            line("nobody", 60, "2026-03-01", billing_line_id=7),
            line(" K9\t", 70, source="ERP_A", billing_line_id=8),
            line("7", 80, source="erp_a ", billing_line_id=9),
            line("k9", 90, source="ERP_A", unit="core_segment", billing_line_id=10),
            line(" ", 95, source="ERP_A", billing_line_id=11),
            line("k9 ", 99, "2025-12-31", source="ERP_A", billing_line_id=12),
        ],
    })


def test_each_line_counts_once_for_its_latest_master_row(sales):
    master = masters.build_customer_master(sales, with_row_ids=True)
    out = reviews.double_count_impact(refresh.performance(sales, Plan()), sales.stn_billings, master)
    got = {r.sales_rep: tuple(r)[3:] for r in out.where("sub_region IN ('Country A1', 'Multi-Country LATAM')").collect()}
    assert got == {
        "Rep — Country A1": (money(8), money(0), money(0), money(8), None),
        "Rep — Cluster Central": (money(8), money(8), money(4), money(4), money("0.5")),
    }
    unmatched = out.where("sales_rep IS NULL AND plan_month = '2026-02-01'").first()
    assert (unmatched.counted_once_amount, unmatched.overstated_amount) == (money(165), money(0))


def test_credit_follows_the_contract_in_force_on_the_invoice_date(sales):
    out = reviews.rep_credit_at_sale(
        sales.stn_billings, masters.build_customer_master(sales), sales.erp_b_rep_contracts
    )
    assert {tuple(r) for r in out.collect()} == {
        (d("2026-01-01"), "Unassigned", "New", 1, money(10)),
        (d("2026-02-01"), "Old", "New", 1, money(20)),
        (d("2026-02-01"), "Unassigned", "New", 1, money(0)),
        (d("2026-03-01"), "New", "New", 1, money(40)),
        (d("2026-03-01"), "Unassigned", "Undated", 1, money(50)),
        (d("2026-03-01"), None, None, 1, money(60)),
    }


def test_only_white_space_and_case_make_a_billing_recoverable(sales):
    out = reviews.recoverable_billings(sales.stn_billings, masters.build_customer_master(sales))
    home = ("Rep — Country A1", "Country A1")
    assert {tuple(r) for r in out.collect()} == {
        ("ERP_A", "CORE_SEGMENT", " K9\t", 1, money(70), 1, *home),
        ("erp_a ", "CORE_SEGMENT", "7", 1, money(80), 2, None, None),
        ("ERP_A", "core_segment", "k9", 1, money(90), 1, *home),
    }


def test_restated_quota_tells_a_missing_row_from_zero(spark):
    from quotaline.plans.quota import sales_quota

    def quota(*rows):
        columns = ("plan_month", "sub_region", "sales_rep", "quota_amount_reporting")
        return sales_quota(table(spark, "sales_quota_excel_loaded", [dict(zip(columns, r)) for r in rows]))

    before = quota(("2026-01-01", "S", "A", "10"), ("2026-01-15", "S", "A", "5"), ("2026-01-01", "S", "B", "0"))
    after = quota(("2026-01-01", "S", "A", " 12.50"), ("n/a", None, "C", "3"))
    assert {tuple(r) for r in reviews.quota_restatement_diff(before, after).collect()} == {
        (d("2026-01-01"), "S", "A", money(15), money("12.5"), money("-2.5")),
        (d("2026-01-01"), "S", "B", money(0), None, money(0)),
        (None, None, "C", None, money(3), money(3)),
    }


def test_leaderboard_gives_every_row_its_own_rank(spark):
    rows = [("A", 1, "-0.5"), ("b", 5, None), ("B", 5, None), (None, 5, None), ("C", 2, "0.5"), ("D", 3, "0.5")]
    mart = spark.createDataFrame(
        [(d("2026-01-01"), None, rep, money(actual), money(0), money(pct)) for rep, actual, pct in rows],
        "plan_month date, sub_region string, sales_rep string, actual_amount_reporting decimal(38,9), "
        "quota_amount_reporting decimal(38,9), attainment_pct decimal(38,9)",
    )
    ranked = reviews.rep_leaderboard(mart).orderBy("rank").collect()
    assert [(r.rank, r.sales_rep) for r in ranked] == list(enumerate(["D", "C", "A", "B", "b", None], start=1))
