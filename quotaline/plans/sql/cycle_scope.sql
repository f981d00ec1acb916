-- Billing lines inside the fiscal cycle.
SELECT billing_line_id, record_source, transaction_date, amount_net_reporting FROM stn_billings
WHERE transaction_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
