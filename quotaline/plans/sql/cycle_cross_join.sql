-- Billing lines paired with the one-row cycle table.
SELECT b.billing_line_id, b.transaction_date, c.cycle_start, c.cycle_end
FROM stn_billings b CROSS JOIN (SELECT DATE '2026-01-01' AS cycle_start, DATE '2026-12-31' AS cycle_end) c
WHERE c.cycle_start <= b.transaction_date AND b.transaction_date <= c.cycle_end
