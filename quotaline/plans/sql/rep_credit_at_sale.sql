-- Each allocated ERP_B line looks up the contract in force on its own date.
WITH master AS (SELECT DISTINCT bill_to_customer_number AS number FROM {q:customer_master_b}),
lines AS (
  SELECT row_number() OVER () AS line, a.*, m.number IS NOT NULL AS known
  FROM {q:rep_allocation} a LEFT JOIN master m ON m.number = a.bill_to_customer_number
  WHERE a.record_source = 'ERP_B'),
owners AS (
  SELECT l.line, arg_max(coalesce(c.account_owner, 'Unassigned'), (c.report_date, c.source_row_id)) AS owner
  FROM lines l JOIN erp_b_rep_contracts c
    ON c.customer_id_norm = l.bill_to_customer_number AND c.report_date <= l.event_date
  GROUP BY l.line)
SELECT CAST(date_trunc('month', event_date) AS DATE) AS plan_month,
       CASE WHEN known THEN coalesce(owner, 'Unassigned') END AS rep_at_sale,
       sales_rep AS current_rep, count(*) AS n_lines, sum(coalesce(total_amount_reporting, 0)) AS amount_reporting
FROM lines LEFT JOIN owners USING (line)
GROUP BY ALL
