-- Customer names trimmed of spaces, one row per raw row.
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname
FROM crm_cust_info
