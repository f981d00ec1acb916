-- Every billing line under the first rule that excludes it.
WITH owners AS (
  SELECT DISTINCT bill_to_customer_number FROM {q:customer_master}
  WHERE record_source = 'ERP_GLOBAL' AND sales_rep IN ('Rep — Cluster Carve-out', 'Unassigned Cluster')
),
r AS (
  SELECT b.amount_net_reporting,
    CASE WHEN b.business_unit IS NULL OR b.business_unit <> 'CORE_SEGMENT' THEN 'out_of_segment'
         WHEN b.transaction_date IS NULL OR b.transaction_date NOT BETWEEN DATE '2026-01-01' AND DATE '2026-12-31' THEN 'out_of_cycle'
         WHEN b.record_source IS NULL OR b.record_source NOT IN ('ERP_A', 'ERP_B', 'ERP_C', 'ERP_GLOBAL') THEN 'out_of_region'
         WHEN b.record_source = 'ERP_GLOBAL' AND NOT EXISTS (SELECT 1 FROM owners o WHERE o.bill_to_customer_number = b.bill_to_customer_number)
           THEN 'global_not_owned'
         ELSE 'included' END AS reason
  FROM stn_billings b
)
SELECT reason, CAST(count(*) AS BIGINT) AS n_lines, CAST(sum(coalesce(amount_net_reporting, 0)) AS DECIMAL(38, 9)) AS amount_reporting
FROM r GROUP BY reason
