-- Internal flag of ERP_A customers.
SELECT customer_id, customer_type_l3, CASE WHEN customer_type_l3 = 'INT' THEN 'Internal' ELSE 'External' END AS intercompany_flag
FROM erp_a_customers
