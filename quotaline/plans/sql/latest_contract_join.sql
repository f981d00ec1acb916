-- Every ERP_B invoice with its customer's latest contract, whatever the date.
SELECT i.source_row_id, trim(i.customer_id, {WS}) AS customer_key, l.account_owner, l.account_group, l.report_date
FROM erp_b_invoices i LEFT JOIN {q:latest_contract} l ON l.customer_id_norm = trim(i.customer_id, {WS})
