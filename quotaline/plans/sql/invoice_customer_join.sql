-- Every ERP_A invoice with each matching customer record.
SELECT i.source_row_id, trim(i.customer_id, {WS}) AS customer_key, c.customer_name, c.city, c.customer_type_l1, c.customer_type_l3
FROM erp_a_invoices i LEFT JOIN erp_a_customers c ON c.customer_id = trim(i.customer_id, {WS})
