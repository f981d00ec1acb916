-- The loaded history: every row of the contract log, unchanged.
SELECT source_row_id, customer_id_norm, account_owner, account_group, report_date FROM erp_b_rep_contracts
