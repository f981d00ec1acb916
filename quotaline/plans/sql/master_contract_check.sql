-- Duplicate keys, blank keys and conflicting reps per source, zeros included.
WITH m AS (SELECT * FROM {q:customer_master}),
per_key AS (
  SELECT record_source, bill_to_customer_number AS k, count(*) AS n_rows,
         count(DISTINCT (coalesce(sales_rep, chr(0)) || chr(1) || coalesce(sub_region, chr(0)))) AS n_pairs,
         coalesce(length(trim(bill_to_customer_number, {WS})), 0) = 0 AS blank
  FROM m GROUP BY record_source, bill_to_customer_number
),
grid AS (
  SELECT s.record_source, c."check" FROM (VALUES ('ERP_A'), ('ERP_B'), ('ERP_C')) s(record_source)
  CROSS JOIN (VALUES ('duplicate_key'), ('blank_key'), ('conflicting_rep')) c("check")
),
stats AS (
  SELECT record_source, 'duplicate_key' AS "check", count(*) AS n_keys, sum(n_rows) AS n_rows FROM per_key WHERE n_rows > 1 GROUP BY 1
  UNION ALL
  SELECT record_source, 'blank_key', count(*), sum(n_rows) FROM per_key WHERE blank GROUP BY 1
  UNION ALL
  SELECT record_source, 'conflicting_rep', count(*), sum(n_rows) FROM per_key WHERE n_pairs > 1 GROUP BY 1
)
SELECT g.record_source, g."check", CAST(coalesce(s.n_keys, 0) AS BIGINT) AS n_keys, CAST(coalesce(s.n_rows, 0) AS BIGINT) AS n_rows
FROM grid g LEFT JOIN stats s USING (record_source, "check")
