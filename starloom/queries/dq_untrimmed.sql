-- Raw first names with leading spaces.
SELECT cst_id, cst_firstname FROM crm_cust_info WHERE rtrim(cst_firstname, ' ') <> trim(cst_firstname, ' ')
