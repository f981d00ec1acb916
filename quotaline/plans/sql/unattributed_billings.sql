-- Customers whose in-scope lines found no master row.
SELECT record_source, bill_to_customer_number, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(sum(coalesce(total_amount_reporting, 0)) AS DECIMAL(38, 9)) AS amount_reporting,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM {q:rep_allocation}
WHERE record_source <> 'QUOTA' AND sales_rep IS NULL
GROUP BY record_source, bill_to_customer_number
