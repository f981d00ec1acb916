-- ERP_A invoices under the names and cleaned values of the master build.
SELECT source_row_id, origin_country AS country_origin, trim(customer_id, {WS}) AS customer_key,
       trim(gl_class, {WS}) AS gl_class, tax_id, upper(trim(country_code, {WS})) AS bill_country,
       upper(trim(state_code, {WS})) AS bill_state, transaction_date AS inclusion_date
FROM erp_a_invoices
