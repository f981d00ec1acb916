-- Every billing line and every typed quota row in one tagged fact.
SELECT record_source, transaction_date AS event_date, CAST(NULL AS VARCHAR) AS sales_rep, CAST(NULL AS VARCHAR) AS sub_region,
       amount_net_reporting AS total_amount_reporting, CAST(NULL AS DECIMAL(38, 9)) AS quota_amount_reporting
FROM stn_billings
UNION ALL
SELECT 'QUOTA', plan_month, sales_rep, sub_region, NULL, quota_amount_reporting
FROM {q:sales_quota}
