-- ERP_B rep from the latest contract owner.
SELECT customer_id_norm, coalesce(account_owner, 'Unassigned') AS sales_rep FROM {q:latest_contract}
