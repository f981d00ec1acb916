-- Allocation fact: in-scope lines joined to the master, filtered by region after the join, plus in-cycle quota.
WITH master AS (SELECT * FROM {q:customer_master}),
quota AS (SELECT * FROM {q:sales_quota}),
actuals AS (
  SELECT b.*, m.sales_rep, m.sub_region
  FROM stn_billings b
  LEFT JOIN master m ON m.record_source = b.record_source AND m.bill_to_customer_number = b.bill_to_customer_number
  WHERE b.business_unit = 'CORE_SEGMENT'
    AND b.transaction_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
    AND (b.record_source IN ('ERP_A', 'ERP_B', 'ERP_C')
         OR (b.record_source = 'ERP_GLOBAL' AND m.sales_rep IN ('Rep — Cluster Carve-out', 'Unassigned Cluster')))
)
SELECT record_source, transaction_date AS event_date, transaction_type, invoice_number, product_key, product_title,
       bill_to_customer_number, bill_to_customer_name, bill_to_location_country, bill_to_location_state,
       bill_to_location_city, functional_currency, quantity_net AS total_quantity,
       amount_net_local AS total_amount_local, amount_net_reporting AS total_amount_reporting, business_unit,
       'Cluster LATAM' AS pl_region_l1, sub_region, sales_rep, CAST(NULL AS DECIMAL(38, 9)) AS quota_amount_reporting
FROM actuals
UNION ALL
SELECT 'QUOTA', plan_month, 'QUOTA', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'REPORTING',
       NULL, NULL, NULL, 'CORE_SEGMENT', 'Cluster LATAM', sub_region, sales_rep, quota_amount_reporting
FROM quota
WHERE plan_month BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
