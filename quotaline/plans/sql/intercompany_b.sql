-- Internal flag of ERP_B invoice lines.
SELECT source_row_id, accounting_classification,
  CASE WHEN accounting_classification = 'INTERCOMPANY' THEN 'Internal' ELSE 'External' END AS intercompany_flag
FROM erp_b_invoices
