-- Actual and quota per month, sub-region, rep and source.
SELECT CAST(date_trunc('month', event_date) AS DATE) AS plan_month, sub_region, sales_rep, record_source,
       CAST(sum(coalesce(total_amount_reporting, 0)) AS DECIMAL(38, 9)) AS actual_amount_reporting,
       CAST(sum(coalesce(quota_amount_reporting, 0)) AS DECIMAL(38, 9)) AS quota_amount_reporting
FROM {q:rep_allocation}
GROUP BY ALL
