-- Billed against allocated per month and source, line by line.
WITH m AS (SELECT * FROM {q:customer_master}),
lines AS (
  SELECT billing_line_id, record_source, bill_to_customer_number, CAST(date_trunc('month', transaction_date) AS DATE) AS plan_month,
         coalesce(amount_net_reporting, 0) AS amount, row_number() OVER () AS line_no
  FROM stn_billings
  WHERE business_unit = 'CORE_SEGMENT' AND transaction_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
    AND record_source IN ('ERP_A', 'ERP_B', 'ERP_C', 'ERP_GLOBAL')
),
tagged AS (
  SELECT l.*, m.sales_rep, m.record_source IS NOT NULL AS matched
  FROM lines l LEFT JOIN m ON m.record_source = l.record_source AND m.bill_to_customer_number = l.bill_to_customer_number
),
kept AS (
  SELECT * FROM tagged
  WHERE record_source IN ('ERP_A', 'ERP_B', 'ERP_C')
     OR (record_source = 'ERP_GLOBAL' AND sales_rep IN ('Rep — Cluster Carve-out', 'Unassigned Cluster'))
),
per_line AS (
  SELECT l.line_no, l.plan_month, l.record_source, l.amount, count(k.line_no) AS times_kept
  FROM lines l LEFT JOIN kept k ON k.line_no = l.line_no
  GROUP BY l.line_no, l.plan_month, l.record_source, l.amount
),
quota AS (
  SELECT CAST(date_trunc('month', plan_month) AS DATE) AS plan_month, 'QUOTA' AS record_source, quota_amount_reporting
  FROM {q:sales_quota} WHERE plan_month BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
),
billed AS (
  SELECT plan_month, record_source, count(*) AS billed_rows, sum(amount) AS billed_amount,
         sum(CASE WHEN times_kept = 0 THEN amount ELSE 0 END) AS dropped_amount,
         sum(CASE WHEN times_kept > 1 THEN (times_kept - 1) * amount ELSE 0 END) AS excess_amount
  FROM per_line GROUP BY 1, 2
  UNION ALL
  SELECT plan_month, record_source, count(*), sum(coalesce(quota_amount_reporting, 0)), 0, 0 FROM quota GROUP BY 1, 2
),
allocated AS (
  SELECT plan_month, record_source, count(*) AS allocated_rows, sum(amount) AS allocated_amount,
         sum(CASE WHEN sales_rep IS NULL THEN amount ELSE 0 END) AS unattributed_amount
  FROM kept GROUP BY 1, 2
  UNION ALL
  SELECT plan_month, record_source, count(*), sum(coalesce(quota_amount_reporting, 0)), 0 FROM quota GROUP BY 1, 2
)
SELECT coalesce(b.plan_month, a.plan_month) AS plan_month, coalesce(b.record_source, a.record_source) AS record_source,
       CAST(coalesce(b.billed_rows, 0) AS BIGINT) AS billed_rows, CAST(coalesce(b.billed_amount, 0) AS DECIMAL(38, 9)) AS billed_amount,
       CAST(coalesce(a.allocated_rows, 0) AS BIGINT) AS allocated_rows, CAST(coalesce(a.allocated_amount, 0) AS DECIMAL(38, 9)) AS allocated_amount,
       CAST(coalesce(a.unattributed_amount, 0) AS DECIMAL(38, 9)) AS unattributed_amount,
       CAST(coalesce(b.excess_amount, 0) AS DECIMAL(38, 9)) AS excess_amount,
       CAST(coalesce(b.dropped_amount, 0) AS DECIMAL(38, 9)) AS dropped_amount
FROM billed b FULL JOIN allocated a ON a.plan_month = b.plan_month AND a.record_source = b.record_source
