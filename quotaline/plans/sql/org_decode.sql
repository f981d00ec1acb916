-- Organisation columns of each ERP_A origin country.
SELECT source_row_id, origin_country,
  CASE origin_country WHEN 'A1' THEN 'Sales Org — Country A1' WHEN 'A2' THEN 'Sales Org — Country A2' END AS sales_org_name,
  CASE origin_country WHEN 'A1' THEN 'ENTITY_A1' WHEN 'A2' THEN 'ENTITY_A2' END AS s1_entity,
  CASE origin_country WHEN 'A1' THEN 'Country A1' WHEN 'A2' THEN 'Country A2' END AS pl_country
FROM erp_a_invoices
