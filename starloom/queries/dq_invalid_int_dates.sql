-- Raw due dates <= 0 or not 8 characters, 0 shown as NULL.
SELECT nullif(sls_due_dt, 0) AS sls_due_dt FROM crm_sales_details
WHERE sls_due_dt IS NOT NULL AND (sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8)
