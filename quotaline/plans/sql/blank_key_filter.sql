-- ERP_A invoice lines with a non-blank customer number.
SELECT source_row_id, customer_id FROM erp_a_invoices WHERE length(trim(customer_id, {WS})) > 0
