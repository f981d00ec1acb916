-- Typed quota: plain decimal amounts only, ISO dates or NULL.
SELECT
  CASE WHEN regexp_full_match(trim(plan_month, {WS}), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(trim(plan_month, {WS}), '%Y-%m-%d') AS DATE) END AS plan_month,
  sales_rep,
  sub_region,
  CAST(trim(quota_amount_reporting, {WS}) AS DECIMAL(38, 9)) AS quota_amount_reporting
FROM sales_quota_excel_loaded
WHERE regexp_full_match(trim(quota_amount_reporting, {WS}), '[+-]?[0-9]+([.][0-9]+)?')
  AND try_cast(trim(quota_amount_reporting, {WS}) AS DECIMAL(38, 9)) IS NOT NULL
