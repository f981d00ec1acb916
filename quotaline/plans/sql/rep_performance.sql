-- Performance mart: the stacked aggregates of the allocation, then attainment.
SELECT plan_month, sub_region, sales_rep, actual_amount_reporting, quota_amount_reporting,
       {RATIO(actual_amount_reporting, quota_amount_reporting)} AS attainment_pct
FROM {q:actual_quota_pivot}
