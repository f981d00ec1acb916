-- Customers with several master rows and in-scope lines.
WITH k AS (
  SELECT record_source, bill_to_customer_number, count(*) AS k,
         count(DISTINCT (coalesce(sales_rep, chr(0)) || chr(1) || coalesce(sub_region, chr(0)))) AS n_reps
  FROM {q:customer_master} GROUP BY 1, 2 HAVING count(*) > 1
),
l AS (
  SELECT record_source, bill_to_customer_number, count(*) AS n_lines, sum(coalesce(amount_net_reporting, 0)) AS billed
  FROM stn_billings
  WHERE business_unit = 'CORE_SEGMENT' AND transaction_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
  GROUP BY 1, 2
)
SELECT k.record_source, k.bill_to_customer_number, CAST(k.k AS BIGINT) AS n_master_rows, CAST(k.n_reps AS BIGINT) AS n_reps,
       CAST(l.n_lines AS BIGINT) AS n_lines, CAST(l.billed AS DECIMAL(38, 9)) AS billed_amount,
       CAST((k.k - 1) * l.billed AS DECIMAL(38, 9)) AS excess_amount
FROM k JOIN l ON l.record_source = k.record_source AND l.bill_to_customer_number = k.bill_to_customer_number
