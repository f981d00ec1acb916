-- Fixed ERP_B labels on every invoice line.
SELECT source_row_id, 'ERP_B' AS record_source, 'Sales Org — Country B' AS sales_org_name, 'ENTITY_B' AS s1_entity,
       'Country B' AS pl_country, 'CORE_SEGMENT' AS business_unit
FROM erp_b_invoices
