-- ERP_C master: core rows passed through with the single territory.
SELECT
  'ERP_C' AS record_source, sales_org_name, s1_entity, pl_country, bill_to_customer_number, ship_to_customer_number,
  bill_to_customer_name, bill_to_location_country, bill_to_location_country AS ship_to_location_country,
  bill_to_location_postal_code, bill_to_location_state, bill_to_location_city, tax_id, tax_id_type,
  customer_segment, business_unit, intercompany_flag,
  'Rep — Southern Cluster' AS sales_rep, 'Southern Cluster' AS sub_region, inclusion_date
FROM erp_c_customer_master
WHERE business_unit = 'CORE_SEGMENT'
