-- Amount text read as an exact decimal.
SELECT quota_amount_reporting,
       CASE WHEN regexp_full_match(trim(quota_amount_reporting, {WS}), '[+-]?[0-9]+([.][0-9]+)?')
            THEN try_cast(trim(quota_amount_reporting, {WS}) AS DECIMAL(38, 9)) END AS quota_amount
FROM sales_quota_excel_loaded
