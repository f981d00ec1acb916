-- Attainment of each month, sub-region and rep.
SELECT plan_month, sub_region, sales_rep, {RATIO(actual_amount_reporting, quota_amount_reporting)} AS attainment_pct
FROM {q:actual_quota_pivot}
