-- Lines without an exact, in-scope master match whose cleaned values have one.
WITH master AS (SELECT record_source, bill_to_customer_number, sales_rep, sub_region FROM {q:customer_master}),
lines AS (
  SELECT * FROM stn_billings b
  WHERE transaction_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
    AND upper(trim(business_unit, {WS})) = 'CORE_SEGMENT'
    AND upper(trim(record_source, {WS})) IN ('ERP_A', 'ERP_B', 'ERP_C')
    AND NOT (business_unit = 'CORE_SEGMENT' AND EXISTS (
      SELECT 1 FROM master m WHERE m.record_source = b.record_source AND m.bill_to_customer_number = b.bill_to_customer_number))),
billed AS (
  SELECT record_source, business_unit, bill_to_customer_number, count(*) AS n_lines,
         sum(coalesce(amount_net_reporting, 0)) AS amount_reporting
  FROM lines GROUP BY ALL),
territory AS (
  SELECT DISTINCT b.record_source, b.business_unit, b.bill_to_customer_number, m.sales_rep, m.sub_region
  FROM billed b JOIN master m ON m.record_source = upper(trim(b.record_source, {WS}))
   AND upper(trim(m.bill_to_customer_number, {WS})) = upper(trim(b.bill_to_customer_number, {WS}))
  WHERE trim(b.bill_to_customer_number, {WS}) <> '')
SELECT b.record_source, b.business_unit, b.bill_to_customer_number, b.n_lines, b.amount_reporting,
       count(*) AS n_territories,
       CASE WHEN count(*) = 1 THEN min(t.sales_rep) END AS sales_rep,
       CASE WHEN count(*) = 1 THEN min(t.sub_region) END AS sub_region
FROM billed b JOIN territory t USING (record_source, business_unit, bill_to_customer_number)
GROUP BY ALL
