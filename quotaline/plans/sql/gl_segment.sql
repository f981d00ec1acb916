-- Business unit of each ERP_A GL class.
SELECT source_row_id, gl_class,
  CASE WHEN trim(gl_class, {WS}) IN ('CORE_A', 'CORE_B', 'CORE_C') THEN 'CORE_SEGMENT'
       WHEN trim(gl_class, {WS}) IN ('LANG_A', 'LANG_B') THEN 'LANGUAGE_SEGMENT'
       WHEN trim(gl_class, {WS}) IN ('PROF_A', 'PROF_B') THEN 'PROFESSIONAL_SEGMENT'
       ELSE 'OTHER_SEGMENT' END AS business_unit
FROM erp_a_invoices
