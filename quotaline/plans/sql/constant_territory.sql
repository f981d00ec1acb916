-- The single ERP_C territory on every row.
SELECT source_row_id, 'Rep — Southern Cluster' AS sales_rep, 'Southern Cluster' AS sub_region FROM erp_c_customer_master
