-- Every pair and month of the cycle, with correlated sums over the mart.
WITH mart AS (SELECT * FROM {q:rep_performance}),
grid AS (SELECT * FROM (SELECT DISTINCT sub_region, sales_rep FROM mart),
         (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS plan_month)),
sums AS (
  SELECT g.plan_month, g.sub_region, g.sales_rep,
         coalesce(sum(m.actual_amount_reporting) FILTER (m.plan_month <= g.plan_month), 0) AS actual_to_date,
         coalesce(sum(m.quota_amount_reporting) FILTER (m.plan_month <= g.plan_month), 0) AS quota_to_date,
         sum(m.quota_amount_reporting) AS cycle_quota, 12 - month(g.plan_month) AS months_left
  FROM grid g JOIN mart m ON m.sub_region IS NOT DISTINCT FROM g.sub_region AND m.sales_rep IS NOT DISTINCT FROM g.sales_rep
  GROUP BY ALL),
missing AS (SELECT *, cycle_quota - actual_to_date AS missing_amount FROM sums)
SELECT *, {RATIO(actual_to_date, quota_to_date)} AS attainment_to_date, {RATIO(missing_amount, months_left)} AS needed_per_month
FROM missing
