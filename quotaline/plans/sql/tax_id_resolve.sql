-- ERP_B tax id and its type.
SELECT customer_id,
  CASE WHEN length(trim(individual_tax_id, {WS})) > 0 THEN individual_tax_id ELSE company_tax_id END AS tax_id,
  CASE WHEN length(trim(individual_tax_id, {WS})) > 0 THEN 'individual' ELSE 'company' END AS tax_id_type
FROM erp_b_customers
