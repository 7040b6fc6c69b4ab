-- One row per clean customer, stamped with the fixed load time.
SELECT DISTINCT cst_id, TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM crm_cust_info WHERE cst_id IS NOT NULL
