-- Month-over-month change of actual and attainment per rep and sub-region.
WITH p AS ({q:rep_performance})
SELECT c.plan_month, c.sub_region, c.sales_rep, c.actual_amount_reporting, c.attainment_pct,
       b.actual_amount_reporting AS previous_actual_amount_reporting,
       b.attainment_pct AS previous_attainment_pct,
       CAST(c.actual_amount_reporting - b.actual_amount_reporting AS DECIMAL(38, 9)) AS actual_change,
       CAST(c.attainment_pct - b.attainment_pct AS DECIMAL(38, 9)) AS attainment_change
FROM p c
LEFT JOIN p b
  ON b.sub_region IS NOT DISTINCT FROM c.sub_region
 AND b.sales_rep IS NOT DISTINCT FROM c.sales_rep
 AND b.plan_month = CAST(c.plan_month - INTERVAL 1 MONTH AS DATE)
