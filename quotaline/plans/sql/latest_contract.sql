-- Latest contract row per customer as stored.
SELECT customer_id_norm, source_row_id, account_owner, account_group, report_date FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id_norm ORDER BY report_date DESC NULLS LAST, source_row_id DESC) AS rv
  FROM erp_b_rep_contracts) WHERE rv = 1
