-- Trimmed customer keys and postal codes.
SELECT customer_id, trim(customer_id, {WS}) AS customer_key, trim(postal_code, {WS}) AS postal_code FROM erp_a_customers
