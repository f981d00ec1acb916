-- Name pattern flags on the upper-cased, trimmed name.
WITH c AS (SELECT customer_id, upper(trim(customer_name, {WS})) AS name_upper FROM erp_a_customers)
SELECT customer_id, name_upper, name_upper LIKE 'CONSUMER%' AS starts_consumer, name_upper LIKE 'ECOMMERCE%' AS starts_ecommerce,
       name_upper LIKE '%CASH SALE%' AS has_cash_sale, name_upper LIKE '%BOOK%' AS has_book, name_upper LIKE '%DISTR%' AS has_distr
FROM c
