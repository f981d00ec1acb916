-- Each change of owner in a customer's dated contract history.
WITH o AS (
  SELECT customer_id_norm, report_date, source_row_id, account_owner,
         lag(account_owner) OVER (PARTITION BY customer_id_norm ORDER BY report_date, source_row_id) AS previous_owner,
         row_number() OVER (PARTITION BY customer_id_norm ORDER BY report_date, source_row_id) = 1 AS is_first
  FROM erp_b_rep_contracts WHERE report_date IS NOT NULL
)
SELECT customer_id_norm, report_date, source_row_id, previous_owner, account_owner, is_first
FROM o WHERE is_first OR previous_owner IS DISTINCT FROM account_owner
