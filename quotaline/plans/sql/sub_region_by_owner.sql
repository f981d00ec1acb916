-- ERP_B sub-region from the latest contract owner.
SELECT customer_id_norm, account_owner,
  CASE WHEN account_owner IN ('Rep — South B', 'Rep — South B Junior') THEN 'Country B — South'
       WHEN account_owner IN ('Rep — North B', 'Rep — North B Junior') THEN 'Country B — North'
       WHEN account_owner = 'Rep — Government B' THEN 'Country B — Government'
       WHEN account_owner = 'Rep — Key Accounts B' THEN 'Country B — Key Accounts'
       ELSE 'Country B — Unassigned' END AS sub_region
FROM {q:latest_contract}
