-- Month start of each billing line.
SELECT billing_line_id, transaction_date, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start FROM stn_billings
