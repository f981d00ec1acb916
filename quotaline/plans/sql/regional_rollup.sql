-- Rep, sub-region and region totals per month, each with its own attainment.
WITH a AS (
  SELECT CAST(date_trunc('month', event_date) AS DATE) AS plan_month, pl_region_l1, sub_region, sales_rep,
         CASE WHEN record_source = 'QUOTA' THEN 0 ELSE coalesce(total_amount_reporting, 0) END AS actual,
         CASE WHEN record_source = 'QUOTA' THEN coalesce(quota_amount_reporting, 0) ELSE 0 END AS quota
  FROM {q:rep_allocation}
),
levels AS (
  SELECT plan_month, 'rep' AS level, pl_region_l1, sub_region, sales_rep, sum(actual) AS actual, sum(quota) AS quota
  FROM a GROUP BY plan_month, pl_region_l1, sub_region, sales_rep
  UNION ALL
  SELECT plan_month, 'sub_region', pl_region_l1, sub_region, NULL, sum(actual), sum(quota)
  FROM a GROUP BY plan_month, pl_region_l1, sub_region
  UNION ALL
  SELECT plan_month, 'region', pl_region_l1, NULL, NULL, sum(actual), sum(quota)
  FROM a GROUP BY plan_month, pl_region_l1
)
SELECT plan_month, level, pl_region_l1, sub_region, sales_rep,
       CAST(actual AS DECIMAL(38, 9)) AS actual_amount_reporting,
       CAST(quota AS DECIMAL(38, 9)) AS quota_amount_reporting,
       {RATIO(actual, quota)} AS attainment_pct
FROM levels
