-- Billing lines of the core segment, compared exactly.
SELECT billing_line_id, record_source, transaction_date, bill_to_customer_number, amount_net_reporting, business_unit
FROM stn_billings WHERE business_unit = 'CORE_SEGMENT'
