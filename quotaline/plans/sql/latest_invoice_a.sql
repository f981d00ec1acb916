-- Latest in-scope ERP_A invoice per origin and customer.
SELECT origin_country, customer_key, source_row_id, inclusion_date FROM (
  SELECT origin_country, trim(customer_id, {WS}) AS customer_key, source_row_id, transaction_date AS inclusion_date,
         row_number() OVER (PARTITION BY origin_country, trim(customer_id, {WS})
                            ORDER BY transaction_date DESC NULLS LAST, source_row_id DESC) AS rv
  FROM erp_a_invoices
  WHERE trim(gl_class, {WS}) IN ('CORE_A', 'CORE_B', 'CORE_C') AND length(trim(customer_id, {WS})) > 0)
WHERE rv = 1
