-- ERP_B name overridden by the latest contract's account group.
SELECT c.customer_id, c.customer_name, l.account_group, coalesce(l.account_group, c.customer_name) AS bill_to_customer_name
FROM erp_b_customers c LEFT JOIN {q:latest_contract} l ON l.customer_id_norm = c.customer_id
