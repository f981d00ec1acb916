-- Per rep: actuals by source ERP and the number of ERPs sold through.
SELECT sales_rep,
       CAST(sum(CASE WHEN record_source = 'ERP_A' THEN coalesce(total_amount_reporting, 0) ELSE 0 END) AS DECIMAL(38, 9)) AS actual_erp_a,
       CAST(sum(CASE WHEN record_source = 'ERP_B' THEN coalesce(total_amount_reporting, 0) ELSE 0 END) AS DECIMAL(38, 9)) AS actual_erp_b,
       CAST(sum(CASE WHEN record_source = 'ERP_C' THEN coalesce(total_amount_reporting, 0) ELSE 0 END) AS DECIMAL(38, 9)) AS actual_erp_c,
       CAST(sum(CASE WHEN record_source = 'ERP_GLOBAL' THEN coalesce(total_amount_reporting, 0) ELSE 0 END) AS DECIMAL(38, 9)) AS actual_erp_global,
       CAST(sum(coalesce(total_amount_reporting, 0)) AS DECIMAL(38, 9)) AS actual_total,
       CAST(count(DISTINCT record_source) AS INTEGER) AS n_sources
FROM {q:rep_allocation}
WHERE record_source <> 'QUOTA'
GROUP BY sales_rep
