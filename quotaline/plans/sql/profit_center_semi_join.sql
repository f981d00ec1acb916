-- ERP_B invoices booked to a core profit center.
SELECT source_row_id, customer_id, profit_center FROM erp_b_invoices i
WHERE EXISTS (SELECT 1 FROM erp_b_profit_centers p WHERE p.profit_center = i.profit_center AND p.segment = 'CORE_SEGMENT')
