-- Every distinct non-NULL value of the three date columns, parsed.
WITH v AS (
  SELECT sls_order_dt AS raw FROM crm_sales_details
  UNION SELECT sls_ship_dt FROM crm_sales_details
  UNION SELECT sls_due_dt FROM crm_sales_details
)
SELECT raw,
       CASE WHEN raw = 0 OR length(CAST(raw AS VARCHAR)) <> 8 THEN NULL
            ELSE CAST(strptime(CAST(raw AS VARCHAR), '%Y%m%d') AS DATE) END AS parsed
FROM v WHERE raw IS NOT NULL
