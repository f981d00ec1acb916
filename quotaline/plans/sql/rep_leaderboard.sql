-- Reps ranked within month and sub-region: each row's rank is one more than the rows ahead of it.
SELECT plan_month, sub_region, sales_rep, actual_amount_reporting, quota_amount_reporting, attainment_pct,
       CAST(row_number() OVER (PARTITION BY plan_month, sub_region
            ORDER BY attainment_pct DESC NULLS LAST, actual_amount_reporting DESC, sales_rep NULLS LAST) AS INTEGER) AS rank
FROM {q:rep_performance}
