-- Loaded quota and restated export, each summed on its own, joined in full.
WITH typed AS (
  SELECT side, sub_region, sales_rep, trim(plan_month, {WS}) AS m, trim(quota_amount_reporting, {WS}) AS q
  FROM (SELECT 'before' AS side, * FROM sales_quota_excel_loaded
        UNION ALL BY NAME SELECT 'after' AS side, * FROM sales_quota_excel_restated)),
sums AS (
  SELECT side, sub_region, sales_rep,
         CASE WHEN regexp_full_match(m, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(date_trunc('month', try_strptime(m, '%Y-%m-%d')) AS DATE) END AS plan_month,
         sum(CAST(q AS DECIMAL(38, 9))) AS amount
  FROM typed
  WHERE regexp_full_match(q, '[+-]?[0-9]+([.][0-9]+)?') AND try_cast(q AS DECIMAL(38, 9)) IS NOT NULL
  GROUP BY ALL)
SELECT coalesce(b.plan_month, a.plan_month) AS plan_month, coalesce(b.sub_region, a.sub_region) AS sub_region,
       coalesce(b.sales_rep, a.sales_rep) AS sales_rep, b.amount AS quota_before, a.amount AS quota_after,
       coalesce(a.amount, 0) - coalesce(b.amount, 0) AS change_amount
FROM (SELECT * FROM sums WHERE side = 'before') b
FULL JOIN (SELECT * FROM sums WHERE side = 'after') a
  ON a.plan_month IS NOT DISTINCT FROM b.plan_month AND a.sub_region IS NOT DISTINCT FROM b.sub_region
 AND a.sales_rep IS NOT DISTINCT FROM b.sales_rep
