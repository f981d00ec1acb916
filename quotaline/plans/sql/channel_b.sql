-- ERP_B channel per invoice and matching customer record.
SELECT i.source_row_id, trim(i.customer_id, {WS}) AS customer_key,
  CASE WHEN trim(i.customer_id, {WS}) IN ('DIST_001', 'DIST_002', 'DIST_003') THEN 'Distributor'
       WHEN i.profit_center IN ('PC_DIRECT_1', 'PC_DIRECT_2') OR length(trim(c.individual_tax_id, {WS})) > 0 THEN 'Direct'
       ELSE 'Unclassified' END AS customer_segment
FROM erp_b_invoices i LEFT JOIN erp_b_customers c ON c.customer_id = trim(i.customer_id, {WS})
