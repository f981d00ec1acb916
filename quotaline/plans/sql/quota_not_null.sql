-- Quota rows that carry an amount text.
SELECT plan_month, sales_rep, sub_region, quota_amount_reporting FROM sales_quota_excel_loaded
WHERE quota_amount_reporting IS NOT NULL
