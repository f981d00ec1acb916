-- Rows and declared columns of each raw table.
SELECT 'erp_a_invoices' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, 8 AS n_columns FROM erp_a_invoices
UNION ALL SELECT 'erp_a_customers', count(*), 7 FROM erp_a_customers
UNION ALL SELECT 'erp_b_invoices', count(*), 5 FROM erp_b_invoices
UNION ALL SELECT 'erp_b_customers', count(*), 8 FROM erp_b_customers
UNION ALL SELECT 'erp_b_rep_contracts', count(*), 5 FROM erp_b_rep_contracts
UNION ALL SELECT 'erp_b_profit_centers', count(*), 2 FROM erp_b_profit_centers
UNION ALL SELECT 'erp_c_customer_master', count(*), 17 FROM erp_c_customer_master
UNION ALL SELECT 'sales_quota_excel_loaded', count(*), 4 FROM sales_quota_excel_loaded
UNION ALL SELECT 'stn_billings', count(*), 17 FROM stn_billings
