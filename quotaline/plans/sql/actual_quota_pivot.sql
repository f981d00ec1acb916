-- Actual and quota side by side, source ERPs merged.
SELECT plan_month, sub_region, sales_rep,
       CAST(sum(CASE WHEN record_source = 'QUOTA' THEN 0 ELSE actual_amount_reporting END) AS DECIMAL(38, 9)) AS actual_amount_reporting,
       CAST(sum(CASE WHEN record_source = 'QUOTA' THEN quota_amount_reporting ELSE 0 END) AS DECIMAL(38, 9)) AS quota_amount_reporting
FROM {q:monthly_by_source}
GROUP BY ALL
