-- Attributed lines of the owned ERPs plus global lines of the carve-out reps.
SELECT billing_line_id, record_source, bill_to_customer_number, sales_rep, sub_region
FROM {q:rep_attribution_join}
WHERE record_source IN ('ERP_A', 'ERP_B', 'ERP_C')
   OR (record_source = 'ERP_GLOBAL' AND sales_rep IN ('Rep — Cluster Carve-out', 'Unassigned Cluster'))
