-- Every billing line with the rep and sub-region of each matching master row.
SELECT b.billing_line_id, b.record_source, b.bill_to_customer_number, b.amount_net_reporting, m.sales_rep, m.sub_region
FROM stn_billings b LEFT JOIN {q:customer_master} m
  ON m.record_source = b.record_source AND m.bill_to_customer_number = b.bill_to_customer_number
