-- Every typed quota row in the 20-column allocation layout.
SELECT 'QUOTA' AS record_source, plan_month AS event_date, 'QUOTA' AS transaction_type,
       CAST(NULL AS VARCHAR) AS invoice_number, CAST(NULL AS VARCHAR) AS product_key, CAST(NULL AS VARCHAR) AS product_title,
       CAST(NULL AS VARCHAR) AS bill_to_customer_number, CAST(NULL AS VARCHAR) AS bill_to_customer_name,
       CAST(NULL AS VARCHAR) AS bill_to_location_country, CAST(NULL AS VARCHAR) AS bill_to_location_state,
       CAST(NULL AS VARCHAR) AS bill_to_location_city, 'REPORTING' AS functional_currency,
       CAST(NULL AS DECIMAL(38, 9)) AS total_quantity, CAST(NULL AS DECIMAL(38, 9)) AS total_amount_local,
       CAST(NULL AS DECIMAL(38, 9)) AS total_amount_reporting, 'CORE_SEGMENT' AS business_unit,
       'Cluster LATAM' AS pl_region_l1, sub_region, sales_rep, quota_amount_reporting
FROM {q:sales_quota}
