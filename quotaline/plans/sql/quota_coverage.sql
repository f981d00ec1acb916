-- Months, sub-regions and reps where one side of actual against quota is missing.
WITH a AS ({q:rep_allocation}),
g AS (
  SELECT CAST(date_trunc('month', event_date) AS DATE) AS plan_month, sub_region, sales_rep,
         CAST(count(*) FILTER (WHERE record_source <> 'QUOTA') AS BIGINT) AS actual_rows,
         CAST(count(*) FILTER (WHERE record_source = 'QUOTA') AS BIGINT) AS quota_rows,
         CAST(sum(CASE WHEN record_source <> 'QUOTA' THEN coalesce(total_amount_reporting, 0) ELSE 0 END) AS DECIMAL(38, 9)) AS actual_amount_reporting,
         CAST(sum(CASE WHEN record_source = 'QUOTA' THEN coalesce(quota_amount_reporting, 0) ELSE 0 END) AS DECIMAL(38, 9)) AS quota_amount_reporting
  FROM a
  GROUP BY 1, 2, 3
)
SELECT plan_month, sub_region, sales_rep,
       CASE WHEN quota_rows = 0 THEN 'no_quota' ELSE 'no_actuals' END AS gap,
       actual_rows, quota_rows, actual_amount_reporting, quota_amount_reporting
FROM g
WHERE quota_rows = 0 OR actual_rows = 0
