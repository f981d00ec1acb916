-- Missing ERP_B country defaulted.
SELECT customer_id, country, coalesce(country, 'Country B') AS bill_to_location_country FROM erp_b_customers
