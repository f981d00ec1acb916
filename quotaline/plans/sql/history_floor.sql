-- ERP_B invoice lines since the history floor.
SELECT source_row_id, customer_id, transaction_date FROM erp_b_invoices WHERE transaction_date >= DATE '2019-01-01'
