-- Conformed master: every row of the three per-source masters.
SELECT * FROM {q:customer_master_a}
UNION ALL BY NAME SELECT * FROM {q:customer_master_b}
UNION ALL BY NAME SELECT * FROM {q:customer_master_c}
