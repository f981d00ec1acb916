-- Private-individual names collapsed to one label.
WITH c AS (SELECT customer_id, customer_name, upper(trim(customer_name, {WS})) AS n FROM erp_a_customers)
SELECT customer_id, customer_name,
  CASE WHEN n LIKE 'CONSUMER%' OR n LIKE 'ECOMMERCE%' OR n LIKE '%CASH SALE%' THEN 'PRIVATE INDIVIDUAL' ELSE n END AS bill_to_customer_name
FROM c
