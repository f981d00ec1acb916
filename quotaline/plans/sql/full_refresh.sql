-- Performance mart when only the quota rows that validation accepts are loaded.
WITH accepted AS (
  SELECT plan_month, sales_rep, sub_region, quota_amount_reporting FROM {q:quota_validate} WHERE reject_reason IS NULL
),
quota AS (
  SELECT CASE WHEN regexp_full_match(trim(plan_month, {WS}), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trim(plan_month, {WS}), '%Y-%m-%d') AS DATE) END AS plan_month,
         sales_rep, sub_region, CAST(trim(quota_amount_reporting, {WS}) AS DECIMAL(38, 9)) AS quota_amount_reporting
  FROM accepted
  WHERE regexp_full_match(trim(quota_amount_reporting, {WS}), '[+-]?[0-9]+([.][0-9]+)?')
),
master AS (SELECT * FROM {q:customer_master}),
actuals AS (
  SELECT CAST(date_trunc('month', b.transaction_date) AS DATE) AS plan_month, m.sub_region, m.sales_rep,
         coalesce(b.amount_net_reporting, 0) AS actual, 0 AS quota
  FROM stn_billings b
  LEFT JOIN master m ON m.record_source = b.record_source AND m.bill_to_customer_number = b.bill_to_customer_number
  WHERE b.business_unit = 'CORE_SEGMENT'
    AND b.transaction_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
    AND (b.record_source IN ('ERP_A', 'ERP_B', 'ERP_C')
         OR (b.record_source = 'ERP_GLOBAL' AND m.sales_rep IN ('Rep — Cluster Carve-out', 'Unassigned Cluster')))
),
planned AS (
  SELECT CAST(date_trunc('month', plan_month) AS DATE), sub_region, sales_rep, 0, coalesce(quota_amount_reporting, 0)
  FROM quota WHERE plan_month BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
),
cells AS (
  SELECT plan_month, sub_region, sales_rep, CAST(sum(actual) AS DECIMAL(38, 9)) AS a, CAST(sum(quota) AS DECIMAL(38, 9)) AS q
  FROM (SELECT * FROM actuals UNION ALL SELECT * FROM planned) GROUP BY ALL
)
SELECT plan_month, sub_region, sales_rep, a AS actual_amount_reporting, q AS quota_amount_reporting, {RATIO(a, q)} AS attainment_pct
FROM cells
