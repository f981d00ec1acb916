-- Presence of the individual tax id.
SELECT customer_id, individual_tax_id, length(trim(individual_tax_id, {WS})) > 0 AS has_individual_tax_id FROM erp_b_customers
