-- Trimmed, upper-cased names and cities.
SELECT customer_id, upper(trim(customer_name, {WS})) AS name_clean, upper(trim(city, {WS})) AS city_clean FROM erp_a_customers
