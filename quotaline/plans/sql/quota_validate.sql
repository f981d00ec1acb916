-- Every export row with parsed values and the first failing check.
WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(plan_month, {WS}), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(trim(plan_month, {WS}), '%Y-%m-%d') AS DATE) END AS d,
    CASE WHEN regexp_full_match(trim(quota_amount_reporting, {WS}), '[+-]?[0-9]+([.][0-9]+)?')
         THEN try_cast(trim(quota_amount_reporting, {WS}) AS DECIMAL(38, 9)) END AS parsed_amount
  FROM sales_quota_excel_loaded
),
r AS (
  SELECT *,
    CASE
      WHEN d IS NULL OR day(d) <> 1 THEN 'bad_month'
      WHEN quota_amount_reporting IS NOT NULL AND parsed_amount IS NULL THEN 'bad_amount'
      WHEN coalesce(length(trim(sales_rep, {WS})), 0) = 0 OR coalesce(length(trim(sub_region, {WS})), 0) = 0 THEN 'blank_key'
    END AS early
  FROM p
)
SELECT plan_month, sales_rep, sub_region, quota_amount_reporting,
       CASE WHEN d IS NOT NULL AND day(d) = 1 THEN d END AS parsed_month,
       parsed_amount,
       CASE WHEN early IS NOT NULL THEN early
            WHEN count(*) OVER (PARTITION BY early IS NULL, d, sales_rep, sub_region) > 1 THEN 'duplicate_grain'
       END AS reject_reason
FROM r
