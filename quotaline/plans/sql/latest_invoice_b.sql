-- Latest core ERP_B invoice since the floor per customer.
SELECT customer_key, source_row_id, inclusion_date, profit_center, accounting_classification FROM (
  SELECT trim(customer_id, {WS}) AS customer_key, source_row_id, transaction_date AS inclusion_date, profit_center,
         accounting_classification,
         row_number() OVER (PARTITION BY trim(customer_id, {WS}) ORDER BY transaction_date DESC NULLS LAST, source_row_id DESC) AS rv
  FROM erp_b_invoices i
  WHERE transaction_date >= DATE '2019-01-01'
    AND EXISTS (SELECT 1 FROM erp_b_profit_centers p WHERE p.profit_center = i.profit_center AND p.segment = 'CORE_SEGMENT'))
WHERE rv = 1
