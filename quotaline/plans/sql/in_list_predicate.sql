-- Direct-sales profit center flag with three-valued logic.
SELECT source_row_id, profit_center, profit_center IN ('PC_DIRECT_1', 'PC_DIRECT_2') AS is_direct FROM erp_b_invoices
