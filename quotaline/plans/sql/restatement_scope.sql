-- The whole mart over the billings as they are and as corrected, joined in full.
WITH b AS (SELECT * FROM {q:rep_performance}),
a AS (WITH stn_billings AS (SELECT * FROM {q:billings_backfill}) SELECT * FROM {q:rep_performance})
SELECT coalesce(b.plan_month, a.plan_month) AS plan_month,
       count(*) FILTER (b.plan_month IS NULL) AS n_added, count(*) FILTER (a.plan_month IS NULL) AS n_removed,
       count(*) FILTER (b.plan_month = a.plan_month AND (b.actual_amount_reporting <> a.actual_amount_reporting
         OR b.quota_amount_reporting <> a.quota_amount_reporting OR b.attainment_pct IS DISTINCT FROM a.attainment_pct)) AS n_changed,
       coalesce(sum(b.actual_amount_reporting), 0) AS actual_before, coalesce(sum(a.actual_amount_reporting), 0) AS actual_after
FROM b FULL JOIN a ON a.plan_month = b.plan_month AND a.sub_region IS NOT DISTINCT FROM b.sub_region
 AND a.sales_rep IS NOT DISTINCT FROM b.sales_rep
GROUP BY 1 HAVING n_added + n_removed + n_changed > 0
