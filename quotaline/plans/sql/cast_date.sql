-- Plan month text read as an ISO date.
SELECT plan_month,
       CASE WHEN regexp_full_match(trim(plan_month, {WS}), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(trim(plan_month, {WS}), '%Y-%m-%d') AS DATE) END AS plan_month_date
FROM sales_quota_excel_loaded
